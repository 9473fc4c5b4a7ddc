import pytest
from pyspark.sql.functions import col, crc32, when

from docketbell.llm.frames import training_sample
from docketbell.llm.queries import read_table, toxicity_scores
from docketbell.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import assert_same_rows, rows

# Synthetic insult stems that can take any suffix.
INSULTS = ("zwix", "qwub", "vyxl")


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def generate_sample_text(generator, is_toxic):
    """Return a generated text and its single toxic sentence, which is empty if the text is not toxic."""
    insult = generator.rng.choice(INSULTS) + generator.phrase(1)
    sentence = (
        f"{generator.phrase(3)} {insult} {generator.phrase(3)}!" if is_toxic else ""
    )
    return (
        f"{generator.prose(generator.rng.randint(1, 12))} {sentence} {generator.prose(3)}",
        sentence,
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(14)
    docs = [
        (doc_id, generate_sample_text(generator, doc_id % 6 == 0)[0])
        for doc_id in range(600)
    ] + make_edge_case_rows()
    # Mislabel one document in fifty as toxic, then add null, out-of-range, conflicting and orphaned labels.
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id % 50 == 1)) for doc_id in range(600)
    ]
    labels += [
        (9000, 0),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (9004, 0),
        (9004, 1),
        (None, 1),
        (777, 1),
    ]
    return train_toxicity_model(documents(spark, docs), make_labels_df(spark, labels))


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    generator = TextGenerator(15)
    samples = [generate_sample_text(generator, doc_id % 2) for doc_id in range(200)]
    scored_df = score_toxicity(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(samples)]),
        model,
    )
    n_correct = 0
    for doc_id, score, sentences in collect_checked_results(
        scored_df, "doc_id", "toxicity", "toxic_sentences"
    ):
        text, toxic_sentence = samples[doc_id]
        assert all(score >= sentence_score for *_, sentence_score in sentences)
        n_correct += (score >= 0.5) == bool(toxic_sentence) and "".join(
            text[start:end] for start, end, _ in sentences
        ) == toxic_sentence
    assert n_correct >= 196


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = documents(spark, [(1, None), (2, "é zwix. Harmless\nqwub vyxl")])
    (base_rate, _), (score, sentences) = collect_checked_results(
        score_toxicity(docs_df, model), "toxicity", "toxic_sentences"
    )
    (*first_span, first_score), (*second_span, second_score) = sentences
    assert (first_span, second_span) == ([0, 7], [17, 26])
    assert 1 - score == pytest.approx(
        (1 - base_rate) * (1 - first_score) * (1 - second_score), rel=1e-3
    )


def test_edge_case_and_very_long_non_toxic_texts_score_low(spark, model):
    scored_rows = collect_checked_results(
        score_toxicity(documents(spark, make_edge_case_rows()), model),
        "toxicity",
        "toxic_sentences",
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 < score < 0.5 and not sentences for score, sentences in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_without_toxic_examples_predicts_non_toxic(spark, labels):
    docs_df = documents(spark, [(1, "zwix"), (2, None)])
    no_positives_model = train_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert [
        score < 0.5
        for (score,) in collect_checked_results(
            score_toxicity(docs_df, no_positives_model), "toxicity"
        )
    ] == [True, True]
    assert score_toxicity(docs_df.limit(0), no_positives_model).isEmpty()


def test_training_sample_respects_limits_with_duplicate_rows(spark):
    docs_df = documents(spark, [(i % 3, f"text {i % 400:05}") for i in range(2000)])
    docs_df = docs_df.select("doc_id", "text")
    labels_df = make_labels_df(spark, [(0, 1), (0, 1), (1, 1)]).toDF("doc_id", "label")
    assert training_sample(docs_df, labels_df, labelled=50).count() == 50
    assert (
        training_sample(docs_df, labels_df, labelled=50, text_bytes=205).count() == 20
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    scored_df = toxicity_scores(spark, medium_dir)
    label_pred_pairs = rows(
        scored_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        (1, 1) in label_pred_pairs
        and (0, 1) not in label_pred_pairs
        and label_pred_pairs.count((1, 0)) < 0.06 * len(label_pred_pairs)
    )

    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scored_df)
