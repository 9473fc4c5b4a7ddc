import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketbell.llm import decontamination
from docketbell.llm.arrays import Ragged
from docketbell.llm.decontamination import (
    find_benchmark_overlap,
    remove_benchmark_overlap,
)
from docketbell.llm.queries import benchmark_overlap
from docketbell.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    TextGenerator,
    alphanumeric_words,
    assert_job_matches_sql,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import assert_same_rows, get_final_plan


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def make_char_tokens(texts):
    return Ragged.of_sizes(
        np.array(list("".join(texts).encode()), np.uint64),
        np.array(list(map(len, texts)), int),
    )


def brute_force_contamination(text, items):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(
            len(words) - ngram_size + 1 if set(item) & set(words) else 0
        ):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids))


@given(
    st.lists(st.text("abc", max_size=90), max_size=4),
    st.lists(st.text("abcd", max_size=150), max_size=4),
)
@settings(deadline=None, database=None)
def test_suffix_automaton_finds_longest_match_at_each_token(items, texts):
    items, texts = [*items, "ab" * 100], [*texts, *items, "c" + "ab" * 130]
    _, lengths = SuffixAutomaton.of(make_char_tokens(items)).stream(
        make_char_tokens(texts)
    )
    expected = []
    for text in texts:
        start = 0
        for end in range(1, len(text) + 1):
            while not any(text[start:end] in item for item in items):
                start += 1
            expected.append(end - start)
    assert lengths.tolist() == expected


@pytest.mark.parametrize("pass_bytes, automaton_words", [(1 << 20, 400_000), (500, 40)])
def test_overlap_matches_brute_force_ngram_search(
    spark, monkeypatch, pass_bytes, automaton_words
):
    monkeypatch.setattr(decontamination, "_AUTOMATON_WORDS", automaton_words)
    rng = TextGenerator(8).rng

    def make_text(word_count):
        return " ".join(rng.choices(["tic", "Tac,", "tö"], k=word_count))

    items = [
        (item_id, make_text(length))
        for item_id, length in enumerate([4, 5, 6, 9, 10, 11, 25, 40, 40, 60, 7, 8], 5)
    ]
    items += [
        (1, "Lonely"),
        (2, None),
        (3, "..."),
        (4, ""),
        items[0],
        (5, make_text(12)),
        (100, items[6][1]),
    ]
    docs = [
        (
            doc_id,
            f"{make_text(rng.randint(0, 40))} {rng.choice(items)[1]}\n{make_text(9)}",
        )
        for doc_id in range(150)
    ]
    docs += make_edge_case_rows()
    overlap = find_benchmark_overlap(
        documents(spark, docs), make_items_df(spark, items), pass_bytes=pass_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in docs
    ]
    assert_same_rows(
        collect_checked_results(overlap, "doc_id", "n_words", "n_hit", "item_ids"),
        expected,
    )


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    items = make_items_df(spark, [(1, "a b c d e f g h i j k l"), (2, "p q r s")])
    docs = [
        (1, "é é é é C, d e f g. é é"),
        (2, "x c d e f x"),
        (3, "x x q r s x x"),
        (4, "p q r s x"),
        (5, None),
    ]
    thresholds = {"window_words": 5, "item_coverage": 0.75}
    cleaned = remove_benchmark_overlap(documents(spark, docs), items, **thresholds)
    assert "Exchange" not in get_final_plan(cleaned)
    assert collect_checked_results(cleaned, "doc_id", "text") == [
        (1, "é é é é . é é"),
        docs[1],
        (3, "x x  x x"),
        docs[4],
    ]
    overlap = find_benchmark_overlap(documents(spark, docs[:2]), items, **thresholds)
    assert collect_checked_results(overlap, "longest_match", "hit_spans") == [
        (5, ((8, 18, 4, 9),)),
        (4, ()),
    ]


def test_handles_empty_inputs_and_null_item_ids(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_checked_results(
        find_benchmark_overlap(docs, make_items_df(spark, [])),
        "n_words",
        "n_hit",
        "item_ids",
    ) == [(2, 0, ())]
    null_id_items = make_items_df(spark, [(None, "words")])
    assert collect_checked_results(
        find_benchmark_overlap(docs, null_id_items), "n_hit", "item_ids"
    ) == [(1, (None,))]
    assert find_benchmark_overlap(documents(spark, []), null_id_items).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    assert_job_matches_sql(spark, benchmark_overlap, medium_dir)
