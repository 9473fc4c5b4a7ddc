import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from docketbell.llm.language import identify_language, train_language_model
from docketbell.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def examples():
    generators = {
        "aa": TextGenerator(11),
        "bb": TextGenerator(12, "sch ung ei ß ach an be te"),
    }
    return [
        (1, generator.prose(6), lang)
        for lang, generator in generators.items()
        for _ in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_rows = [(2, None, "aa"), (3, "", "cc"), (4, "no language", None)]
    return train_language_model(
        documents(spark, examples + invalid_rows, ", lang string")
    )


def compute_reference_ppm_bits(training_texts, text, order=3):
    """Return the code length of `text` in bits under byte-level PPM, using escape method C with exclusion."""

    def get_context_byte_pairs(input_text):
        data = b"\xff" * order + input_text.encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model, examples):
    texts = [examples[0][1], TextGenerator(13).prose(3), "Unseen 字 bytes\x00", "a", ""]
    corpora = [
        [text for _, text, lang in examples if lang == language]
        for language in ("aa", "bb")
    ]
    assert list(model.trees) == ["aa", "bb"]
    expected = [
        [compute_reference_ppm_bits(corpus, text) for corpus in corpora]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_skewed_corpus_retains_rare_nodes_of_largest_language(spark, examples):
    # A synthetic address that occurs once in 3 MB of text.
    address = "Box 4071, 98 Quay Way"
    pages = [TextGenerator(seed).prose(100) for seed in range(10)] * 45
    docs = [(1, text, "big") for text in (*pages, address)] + examples
    skewed_model = train_language_model(documents(spark, docs, ", lang string"))
    bits = dict(
        zip(skewed_model.trees, skewed_model.code_lengths(pa.array([address]))[0])
    )
    assert sum(len(page.encode()) for page in pages) > 3_000_000
    assert bits["big"] == pytest.approx(
        compute_reference_ppm_bits([*pages, address], address)
    )
    assert collect_checked_results(
        identify_language(documents(spark, [(1, address)]), skewed_model), "lang_pred"
    ) == [("big",)]


def test_high_order_model_probabilities_sum_to_one(spark, examples):
    high_order_model = train_language_model(
        documents(spark, examples, ", lang string"), order=6
    )
    for context in (b"ung sc", b"zzzzan", b"zzzzzz", b"\xff" * 6):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(
            -high_order_model.trees["bb"].code_lengths(ngrams, 6)
        ).sum() == pytest.approx(1)


def test_model_exceeding_max_nodes_is_fully_applied_in_bounded_shards(
    spark, examples, monkeypatch
):
    large_model = train_language_model(
        documents(spark, examples, ", lang string"), order=6, max_nodes=3000
    )
    shard_sizes = []
    broadcast = spark.sparkContext.broadcast

    def spy_broadcast(tables):
        shard_sizes.append(sum(len(entries) for entries, _ in tables.values()))
        return broadcast(tables)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    texts = [
        examples[0][1],
        examples[-1][1],
        TextGenerator(13).prose(3),
        "Unseen 字 bytes\x00",
        "an",
        "an",
        "12",
        "",
        None,
    ]
    predictions = identify_language(
        documents(spark, [(None, text) for text in texts]), large_model
    )
    predictions = collect_checked_results(
        predictions, "text", "lang_pred", "lang_score", "bits_per_byte"
    )
    assert Counter(text for text, *_ in predictions) == Counter(texts)
    assert max(shard_sizes) <= 3000 < sum(shard_sizes) == large_model.terms.count()
    corpora = {
        language: [text for _, text, lang in examples if lang == language]
        for language in ("aa", "bb")
    }
    for text, language, score, bits_per_byte in predictions:
        if text in ("12", "", None):
            assert (language, score, bits_per_byte) == ("und", 0, None)
        else:
            bits = {
                lang: compute_reference_ppm_bits(corpus, text, order=6)
                for lang, corpus in corpora.items()
            }
            assert language == min(bits, key=bits.get)
            assert bits_per_byte == pytest.approx(bits[language] / len(text.encode()))
            assert score == pytest.approx(
                1
                / sum(2 ** (bits[language] - lang_bits) for lang_bits in bits.values())
            )


def test_tie_is_preserved_across_model_shards(spark):
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], ", lang string")
    sharded_model = train_language_model(docs_df, max_nodes=20)
    assert (
        collect_checked_results(
            identify_language(docs_df, sharded_model), "lang_pred", "lang_score"
        )
        == [("yy", 0.5)] * 2
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = [*make_edge_case_rows(), (1, "12 34")]
    predictions = collect_checked_results(
        identify_language(documents(spark, docs), model),
        "text",
        "lang_pred",
        "lang_score",
    )
    assert len(predictions) == len(docs)
    for text, language, score in predictions:
        if not any(map(str.isalpha, text or "")):
            assert (language, score) == ("und", 0)
        else:
            assert 0.5 <= score <= 1 and language in (
                ("aa",) if "." in text else ("aa", "bb")
            )


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], ", lang string")
    assert (
        collect_checked_results(
            identify_language(docs_df, train_language_model(docs_df)),
            "lang_pred",
            "lang_score",
        )
        == [("yy", 0.5)] * 2
    )
    untrained_model = train_language_model(docs_df.limit(0))
    assert (
        collect_checked_results(
            identify_language(docs_df, untrained_model), "lang_pred"
        )
        == [("und",)] * 2
    )
    assert identify_language(docs_df.limit(0), untrained_model).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_table(spark, medium_dir, "documents")
    predictions_df = document_languages(spark, medium_dir)
    is_correct = [
        label == pred
        for label, pred in rows(
            predictions_df.where("held_out").join(docs_df, "doc_id"),
            "lang",
            "lang_pred",
        )
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98

    corrupted_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(col("lang"))
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions_df)
