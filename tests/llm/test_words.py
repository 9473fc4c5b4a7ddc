import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docketbell.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    replace_spans,
    count_span_words,
)
from docketbell.llm.tasks import rebatch_by_key
from docketbell.llm.words import ALPHANUMERIC, WHITESPACE_DELIMITED, Words, shingles
from tests.llm.corpus import alphanumeric_words, spaced_words
from tests.support import rows

TEXTS = st.lists(st.none() | st.text("aAb1 .\n\x00é😀", max_size=40), max_size=6)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values) and len(set(zip(hashes, values))) == len(
        set(hashes)
    ) == len(set(values))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_matches_regex_reference(texts):
    for rule, split in (
        (ALPHANUMERIC, alphanumeric_words),
        (WHITESPACE_DELIMITED, spaced_words),
    ):
        words, expected = Words.of(pa.array(texts, pa.string()), rule), list(
            map(split, texts)
        )
        assert words.hashes.sizes.tolist() == list(map(len, expected))
        assert_one_to_one(words.hashes.values.tolist(), sum(expected, []))
        row_indices = words.hashes.owners
        spans = zip(
            row_indices,
            words.code_points(row_indices, words.starts),
            words.code_points(row_indices, words.ends),
        )
        assert [split(texts[row][start:end]) for row, start, end in spans] == [
            [word] for word in sum(expected, [])
        ]


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None, database=None)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(spaced_words, texts)
    ]
    shingle_hashes = shingles(
        Words.of(pa.array(texts, pa.string()), WHITESPACE_DELIMITED).hashes, width
    )
    assert shingle_hashes.sizes.tolist() == list(map(len, expected))
    assert_one_to_one(shingle_hashes.values.tolist(), sum(expected, []))


def test_long_word_hashes_depend_on_every_character_and_its_position():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)] + [
        "a" * size for size in range(1, 99)
    ]
    assert len(
        set(Words.of(pa.array(variants), WHITESPACE_DELIMITED).hashes.values)
    ) == len(variants)


def test_groups_are_never_split_between_batches():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 1, 4])
    batches = [pa.record_batch({"key": chunk}) for chunk in np.array_split(keys, 5)]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 4)
    ]
    assert (
        sum(rebatched, []) == keys.tolist()
        and sum(len(set(batch)) for batch in rebatched) == 6
    )


def test_spans_are_merged_and_replaced_by_code_point_offset(spark):
    spans = [(8, 9, 4, 5), (2, 5, 1, 3), (2, 3, 1, 2), (6, 7, 3, 4), (12, 13, 6, 7)]
    df = spark.createDataFrame(
        [("\ufeff 😀 b é d \ufeff f", spans), (None, [])],
        f"text string, spans {SPANS_SCHEMA}",
    )
    merged = merge_spans(col("spans"))
    result_df = df.select(
        merged.alias("a"),
        count_span_words(merged).alias("b"),
        replace_spans(col("text"), merged, "#"),
    )
    assert rows(result_df) == [
        (((2, 9, 1, 5), (12, 13, 6, 7)), 5, "\ufeff # \ufeff #"),
        ((), 0, None),
    ]
