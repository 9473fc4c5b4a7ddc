import re

import pytest
from pyspark.sql.functions import col

from docketbell.llm.queries import deduplicated_passages, read_table
from docketbell.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    TextGenerator,
    alphanumeric_words,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import assert_same_rows, rows


def find_repeated_words(docs, splitter):
    """Return, for each document, the indices of the words in units that duplicate an earlier unit.

    `splitter` maps a text to one (first word index, words) pair per unit, such as an n-gram, line or paragraph.
    """
    seen, repeated = set(), {}
    for doc_id, text in sorted(docs):
        repeated[doc_id] = set()
        for start, words in splitter(text):
            if words in seen:
                repeated[doc_id].update(range(start, start + len(words)))
            seen.add(words)
    return repeated


def make_ngram_splitter(n):
    def split_ngrams(text):
        words = alphanumeric_words(text)
        return [
            (start, tuple(words[start : start + n]))
            for start in range(len(words) - n + 1)
        ]

    return split_ngrams


def make_block_splitter(separator):
    def split_blocks(text):
        start = 0
        for words in map(alphanumeric_words, re.split(separator, text)):
            yield start, tuple(words)
            start += len(words)

    return split_blocks


def get_removed_words(original_text, cleaned_text, spans):
    """Return the word indices covered by `spans`, validating their offsets against the original and cleaned text."""
    words = alphanumeric_words(original_text)
    retained_parts = []
    position = 0
    for start, end, first_word, end_word in spans:
        assert (
            alphanumeric_words(original_text[start:end]) == words[first_word:end_word]
        )
        retained_parts.append(original_text[position:start])
        position = end
    assert "".join(retained_parts) + original_text[position:] == cleaned_text
    return {
        index
        for *_, first_word, end_word in spans
        for index in range(first_word, end_word)
    }


@pytest.mark.parametrize("unit, separator", [("line", "\n"), ("paragraph", "\n\n")])
def test_removes_duplicate_units_ignoring_case_and_punctuation(spark, unit, separator):
    generator = TextGenerator(5)
    base_lines = [generator.phrase(generator.rng.randint(1, 9)) for _ in range(15)]
    formatters = [
        str,
        lambda line: f"- {line}!",
        lambda line: line.replace("a", "A").replace(" ", ",  "),
    ]

    def generate_line():
        formatter = generator.rng.choice(formatters)
        words = generator.rng.choice([*base_lines, generator.phrase(5)])
        return formatter(words) + "\n" * generator.rng.randint(1, 2)

    docs = {
        doc_id: "".join(generate_line() for _ in range(6))
        for doc_id in generator.rng.sample(range(99), 40)
    }
    cleaned_df = remove_repeated_passages(
        documents(spark, docs.items()), unit=unit, min_words=1, passage_words=None
    )
    actual = collect_checked_results(cleaned_df, "doc_id", "text", "removed_spans")
    expected = find_repeated_words(docs.items(), make_block_splitter(separator))
    assert {
        doc_id: get_removed_words(docs[doc_id], text, spans)
        for doc_id, text, spans in actual
    } == expected


def test_fully_removes_repeated_fifty_word_passages_within_lines(spark):
    generator = TextGenerator(6)
    passages = [generator.phrase(50) for _ in range(60)]
    docs = {
        doc_id: f"{generator.phrase(20)} {passages[doc_id % 60]} {generator.phrase(20)}"
        for doc_id in range(120)
    }
    cleaned_df = remove_repeated_passages(documents(spark, docs.items()))
    for doc_id, text, spans, count in collect_checked_results(
        cleaned_df, "doc_id", "text", "removed_spans", "n_removed_words"
    ):
        assert len(get_removed_words(docs[doc_id], text, spans)) == count
        assert count == (0 if doc_id < 60 else 50)


@pytest.mark.parametrize("min_words, passage_words", [(32, 50), (4, 15), (6, 6)])
def test_fully_removes_overlapping_duplicates_within_and_across_documents(
    spark, min_words, passage_words
):
    generator = TextGenerator(8)
    sources = [generator.phrase(4 * passage_words).split() for _ in range(40)] + [
        generator.phrase(3).split() * 99
    ]

    def sample_excerpt(source):
        start = generator.rng.randrange(2 * passage_words)
        return " ".join(
            source[start : start + generator.rng.randint(min_words, 2 * passage_words)]
        )

    def generate_text():
        return " ".join(
            map(
                sample_excerpt,
                generator.rng.choices(generator.rng.sample(sources, 2), k=5),
            )
        )

    docs = {doc_id: generate_text() for doc_id in generator.rng.sample(range(999), 150)}
    must_remove, may_remove = (
        find_repeated_words(docs.items(), make_ngram_splitter(n))
        for n in (passage_words, min_words)
    )
    cleaned_df = remove_repeated_passages(
        documents(spark, docs.items()), min_words=min_words, passage_words=passage_words
    )
    for doc_id, cleaned_text, spans in collect_checked_results(
        cleaned_df, "doc_id", "text", "removed_spans"
    ):
        assert (
            must_remove[doc_id]
            <= get_removed_words(docs[doc_id], cleaned_text, spans)
            <= may_remove[doc_id]
        )


def test_preserves_edge_case_rows_and_short_repeats_and_deduplicates_by_rank(spark):
    generator = TextGenerator(7)
    page = generator.prose(12)
    footer = "All rights reserved."
    unchanged_rows = [
        *make_edge_case_rows(),
        (1, f"{generator.prose(9)}\n{footer}"),
        (2, f"{generator.prose(9)}\n{footer}"),
        (4, page),
    ]
    docs_df = documents(spark, [*unchanged_rows, (3, page), (None, page)]).withColumn(
        "age", -col("doc_id")
    )
    cleaned_rows = collect_checked_results(
        remove_repeated_passages(docs_df, rank_column="age"), "doc_id", "text"
    )
    assert_same_rows(cleaned_rows, [*unchanged_rows, (3, ""), (None, "")])


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_removes_duplicate_lines_of_any_length(spark, tmp_path):
    docs = [
        (1, "Menu\nFirst page\nAll rights reserved."),
        (2, "Own line\nOwn line\nall rights reserved"),
        (3, "Menu"),
    ]
    documents(spark, docs).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cleaned_rows = rows(
        deduplicated_passages(spark, str(tmp_path)), "doc_id", "text", "n_removed_words"
    )
    assert_same_rows(cleaned_rows, [(*docs[0], 0), (2, "Own line\n", 5), (3, "", 1)])


def test_job_fully_removes_long_duplicates_without_false_positives(spark, medium_dir):
    docs = dict(rows(read_table(spark, medium_dir, "documents"), "doc_id", "text"))
    passages = find_repeated_words(docs.items(), make_ngram_splitter(50))
    ngrams, lines = (
        find_repeated_words(docs.items(), splitter)
        for splitter in (make_ngram_splitter(32), make_block_splitter("\n"))
    )
    assert any(passages.values())
    for doc_id, text, _, spans in rows(deduplicated_passages(spark, medium_dir)):
        removed = get_removed_words(docs[doc_id], text, spans)
        assert (
            passages[doc_id] | lines[doc_id]
            <= removed
            <= ngrams[doc_id] | lines[doc_id]
        )
