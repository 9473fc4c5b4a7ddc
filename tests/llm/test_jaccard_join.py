from fractions import Fraction

import numpy as np
import pytest

from docketbell.llm.jaccard_join import (
    choose_boundary,
    drop_near_duplicates,
    jaccard_groups,
)
from docketbell.llm.queries import near_duplicate_groups
from docketbell.llm.set_join import TaskLimits
from tests.llm.corpus import (
    SMALL_TASK_LIMITS,
    TextGenerator,
    assert_job_matches_sql,
    documents,
    brute_force_groups,
    make_edge_case_rows,
    collect_checked_results,
    spaced_words,
)
from tests.support import assert_same_rows, task_loads


def make_corpus():
    generator, texts = TextGenerator(1), []
    for length in (1, 2, 3, 4, 7, 11, 12, 20, 28, 33, 60, 110, 400):
        base = generator.phrase(length)
        texts += [
            base,
            base,
            base.upper(),
            base.replace(" ", " \n"),
            f"{base} more",
            f"one {base} more",
        ]
        texts += [
            generator.edited(base, edit_count) for edit_count in (1, 1, 2, 3, 5, 8, 13)
        ]
    chain_words = generator.words(160)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    cluster_base = generator.phrase(120)
    footer = generator.phrase(40)
    texts += [generator.edited(cluster_base, 2) for _ in range(60)] + [
        f"{generator.phrase(15)} {footer}" for _ in range(30)
    ]
    texts += [cluster_base] * 3 + [
        f"{cluster_base} {generator.phrase(generator.rng.randint(1, 16))}"
        for _ in range(25)
    ] * 2
    generator.rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, cluster_base)]


def brute_force_jaccard_groups(rows, width, threshold):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (spaced_words(text) for _, text in rows)
    ]

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    groups = brute_force_groups([doc_id for doc_id, _ in rows], is_similar)
    return [
        (doc_id, len(shingles), *group)
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


@pytest.mark.parametrize(
    "width, similarity, boundary, limits",
    [
        (3, 0.9, None, TaskLimits()),
        (5, 0.8, 27, SMALL_TASK_LIMITS),
        (3, 0.8, 1, TaskLimits()),
        (2, 0.9, 500, TaskLimits()),
    ],
)
def test_groups_match_brute_force_for_any_boundary(
    spark, width, similarity, boundary, limits
):
    rows = make_corpus()
    docs = documents(spark, rows)
    groups = jaccard_groups(
        docs,
        shingle_words=width,
        similarity=similarity,
        boundary=boundary,
        limits=limits,
    )
    actual = collect_checked_results(
        groups, "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert_same_rows(actual, brute_force_jaccard_groups(rows, width, similarity))


def test_deduplication_keeps_one_row_per_group(spark):
    generator = TextGenerator(2)
    text_a = generator.phrase(200)
    text_b = generator.phrase(200)
    rows = [
        (7, text_a),
        (3, f"{text_a} more"),
        (3, f"{text_a} more"),
        (None, text_a),
        (None, text_b),
        (8, ""),
        (9, ""),
    ]
    deduplicated = collect_checked_results(
        drop_near_duplicates(documents(spark, [*rows, (10, None)])), "doc_id", "text"
    )
    assert_same_rows(
        deduplicated,
        [(3, f"{text_a} more"), (None, text_b), (8, ""), (9, ""), (10, None)],
    )


def test_link_counting_scales_linearly_for_near_duplicate_cluster(spark):
    base, count = TextGenerator(3).phrase(150), 1500
    docs = documents(
        spark, [(doc_id, f"{base} own{doc_id}") for doc_id in range(count)]
    )
    with task_loads(spark) as loads:
        actual = collect_checked_results(
            jaccard_groups(docs, limits=TaskLimits(tile_sets=10)),
            "n_links",
            "component_id",
        )
    assert actual == [(count - 1, 0)] * count
    assert max(loads) <= count and sum(loads) < 40 * count


def test_choose_boundary_minimizes_total_cost():
    sizes = np.array([1, 10, 20, 30])
    assert (
        choose_boundary(sizes, np.array([1, 9, 3, 50]), np.array([2, 5, 20, 8])) == 30
    )
    assert (
        choose_boundary(sizes, np.array([5, 9, 30, 50]), np.array([2, 5, 20, 8])) == 1
    )
    assert choose_boundary(sizes, np.ones(4), np.full(4, 2)) > 30


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    assert_job_matches_sql(spark, near_duplicate_groups, medium_dir)
