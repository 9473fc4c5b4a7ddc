from functools import cache

import pytest

from docketbell.llm.line_dedup import remove_similar_lines
from docketbell.llm.queries import deduplicated_lines, read_table
from docketbell.llm.set_join import TaskLimits
from tests.llm.corpus import (
    SMALL_TASK_LIMITS,
    MAX_LONG,
    TextGenerator,
    alphanumeric_words,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import assert_same_rows, rows


@cache
def by_brute_force(*docs):
    """Return (doc_id, remaining text, line count, removed lines) per row by comparing each line with all earlier ones."""

    def split_lines(doc_id, text):
        lines = [] if text is None else text.split("\n")
        return [
            ((MAX_LONG if doc_id is None else doc_id, line_no), line)
            for line_no, line in enumerate(lines)
        ]

    all_lines = [
        (position, set(alphanumeric_words(line)))
        for doc in docs
        for position, line in split_lines(*doc)
    ]
    all_lines.sort(key=lambda entry: entry[0])

    def find_earliest_match(position, words):
        for other_position, other_words in all_lines:
            if other_position >= position or not words:
                return None
            if 9 * len(words & other_words) >= 4 * (len(words) + len(other_words)):
                return other_position

    expected = []
    for doc_id, text in docs:
        lines = [
            (line, find_earliest_match(position, set(alphanumeric_words(line))))
            for position, line in split_lines(doc_id, text)
        ]
        matches = [
            (line_no, *match) for line_no, (_, match) in enumerate(lines) if match
        ]
        removed = tuple(
            (line_no, None if rank == MAX_LONG else rank, match_line_no)
            for line_no, rank, match_line_no in matches
        )
        expected.append(
            (
                doc_id,
                text and "\n".join(line for line, match in lines if not match),
                len(lines),
                removed,
            )
        )
    return expected


@pytest.mark.parametrize("limits", [TaskLimits(), SMALL_TASK_LIMITS])
def test_removed_lines_match_brute_force(spark, limits):
    generator = TextGenerator(4)
    base_lines = [
        generator.phrase(length) for length in (1, 3, 4, 5, 9, 10, 18, 40, 120, 300)
    ] + ["", "---"]

    def generate_line():
        return generator.edited(
            generator.rng.choice(base_lines),
            generator.rng.choice([0, 0, 1, 1, 2, 4, 9, 30]),
        )

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(7)))
        for doc_id in generator.rng.sample(range(-50, 500), 90)
    ]
    docs += [
        *make_edge_case_rows(),
        (None, base_lines[6]),
        (None, "only here\nHere, only!"),
        (600, generator.phrase(30_000)),
    ]
    cleaned_df = remove_similar_lines(documents(spark, docs), limits=limits)
    assert_same_rows(
        collect_checked_results(
            cleaned_df, "doc_id", "text", "n_lines", "removed_lines"
        ),
        by_brute_force(*docs),
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs = [(1, "a b c d\n\nx y z"), (2, "A, b c d e!\n\nx y z w"), (3, "a b c d e f")]
    cleaned_rows = collect_checked_results(
        remove_similar_lines(documents(spark, docs)), "doc_id", "text", "removed_lines"
    )
    assert sorted(cleaned_rows) == [
        (1, "a b c d\n\nx y z", ()),
        (2, "\nx y z w", ((0, 1, 0),)),
        (3, "", ((0, 2, 0),)),
    ]


def test_empty_input_returns_empty_output(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    docs = rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        deduplicated_lines(spark, small_dir).drop("n_removed"), by_brute_force(*docs)
    )
