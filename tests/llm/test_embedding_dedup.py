import numpy as np
import pytest
from pyspark.sql.functions import lit

from docketbell.llm.embedding_dedup import GraphSettings, embedding_groups
from docketbell.llm.hnsw import NONE, SmallWorld
from docketbell.llm.queries import embedding_duplicates, read_table
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    brute_force_groups,
    collect_checked_results,
)
from tests.support import assert_same_rows, rows


def make_embeddings_df(spark, vectors, element_type="float"):
    df = spark.createDataFrame(
        list(vectors), f"vec_id long, embedding array<{element_type}>"
    )
    return df.withColumns({name: lit(name) for name in PASSTHROUGH_COLUMNS})


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_cosine_groups(ids, vectors):
    unit_vectors = normalize_vectors(np.array(vectors, np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    return dict(zip(ids, brute_force_groups(ids, lambda a, b: adjacency[a][b])))


@pytest.mark.parametrize("count", [1, 2, 3, 17, 2000])
def test_hnsw_finds_nearest_neighbours(count):
    rng = np.random.default_rng(count)
    vectors, queries = (
        normalize_vectors(rng.standard_normal((size, 24), np.float32))
        for size in (count, 200)
    )
    graph = SmallWorld.build(vectors, degree=16, beam=40)
    nodes, _ = graph.search(queries, 32)
    assert (
        np.mean((nodes == (queries @ vectors.T).argmax(axis=1)[:, None]).any(axis=1))
        > 0.95
    )
    for layer in graph.layers:
        adjacency = [row[row != NONE].tolist() for row in layer]
        assert all(
            node not in neighbours and len(set(neighbours)) == len(neighbours)
            for node, neighbours in enumerate(adjacency)
        )
        assert layer.max() < len(layer)


@pytest.mark.parametrize(
    "settings",
    [
        GraphSettings(),
        GraphSettings(degree=3, build_beam=4, beam=1, shard_values=20_000),
    ],
)
def test_audits_maintain_high_recall_with_low_quality_index(spark, settings):
    rng = np.random.default_rng(20)
    base_vectors = normalize_vectors(rng.standard_normal((1800, 32)))
    near_threshold = base_vectors[:500] + 0.47 * normalize_vectors(
        rng.standard_normal((500, 32))
    )
    dense_cluster = base_vectors[-1] + 0.3 * normalize_vectors(
        rng.standard_normal((400, 32))
    )
    chain = [
        np.cos(angle) * base_vectors[-2] + np.sin(angle) * base_vectors[-3]
        for angle in np.arange(0.3, 3, 0.3)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            chain,
            base_vectors[490:510],
            [base_vectors[-4]] * 50,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    expected = brute_force_cosine_groups(ids, vectors)

    groups = embedding_groups(
        make_embeddings_df(spark, zip(ids, vectors.tolist())), settings=settings
    )
    actual = collect_checked_results(
        groups, "vec_id", "n_links", "component_id", "kept"
    )
    assert (
        len(actual) == len(ids) and sum(n_links for _, n_links, _, _ in actual) % 2 == 0
    )
    for vec_id, n_links, component_id, kept in actual:
        assert (
            n_links <= expected[vec_id][0]
            and expected[component_id][1] == expected[vec_id][1]
        )
        assert kept == (vec_id == component_id)
    exact_matches = [
        (n_links, component_id) == expected[vec_id]
        for vec_id, n_links, component_id, _ in actual
        if expected[vec_id][0]
    ]
    assert len(exact_matches) > 900 and np.mean(exact_matches) > 0.98


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    vectors = list(enumerate(invalid_vectors * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in vectors]
    cases = [
        (20, [3.0, 1.0, 0.0], 1, 20),
        (21, [3.0, 0.0, 1.0], 1, 20),
        (30, [1e300, 1e300], 3, 30),
        (31, [1e-300, 1e-300], 3, 30),
        (31, [1e-300, 1e-300], 3, 30),
        (None, [2.0, 2.0], 3, 30),
        (32, [-1.0, -1.0], 0, 32),
        (40, [5.0], 1, 40),
        (41, [0.1], 1, 40),
        (None, [-5.0], 0, None),
    ]
    vectors += [case[:2] for case in cases]
    expected += [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    ]
    groups = embedding_groups(make_embeddings_df(spark, vectors, "double"))
    assert_same_rows(
        collect_checked_results(groups, "vec_id", "n_links", "component_id", "kept"),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force_cosine_groups(
        *zip(*rows(read_table(spark, small_dir, "embeddings"), "vec_id", "embedding"))
    )
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in expected.items()
    ]
    assert_same_rows(embedding_duplicates(spark, small_dir), expected)
