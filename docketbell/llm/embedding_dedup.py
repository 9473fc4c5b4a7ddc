"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards, which also spreads out large clusters of near duplicates. One task
builds each shard's index. Every vector then queries every shard: a task takes a pair of shards and searches in both
directions, so it has two chances to find each match between them and no other task emits the same match.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from docketbell.llm.arrays import Ragged, run_starts
from docketbell.llm.frames import (
    join_results,
    digest,
    materialize_with_cleanup,
    shuffle_partitions,
)
from docketbell.llm.hnsw import NONE, SmallWorld, layer_sizes
from docketbell.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    collapse_duplicates,
    link_groups,
    union_find,
)
from docketbell.llm.tasks import Columns, map_groups
from docketbell.operators.joins import join_groups
from docketbell.sources.storage import stage

_log = logging.getLogger(__name__)

_INDEX_SCHEMA = (
    "dimensions int, shards int, shard int, position int, node long, copies long, embedding array<double>, "
    "edges array<int>, clump int, beam int, recall double"
)

# The index uses single precision, so candidates get a slightly lower threshold than the double-precision verification.
_COSINE_TOLERANCE = 1e-4
_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Settings for shard sizing, index construction and recall checks.

    A shard holds at most roughly `shard_values` vector components. Small tables are still split into up to
    `min_shards` shards of at least `min_shard_vectors` vectors, so they build in parallel. The beam width starts at
    `beam` and doubles until the index reaches `recall`, measured against brute force on `audit_queries` queries.
    """

    degree: int = 16
    build_beam: int = 40
    beam: int = 16
    recall: float = 0.97
    audit_queries: int = 256
    shard_values: int = 1 << 22
    min_shards: int = 4
    min_shard_vectors: int = 1000


def embedding_groups(
    vectors: DataFrame,
    *,
    cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) with similarity of at least `cosine` and group them into connected components.

    Adds `n_links` (other directly linked rows, including exact duplicates), `component_id` (the lowest `vec_id` in the
    component) and `kept` (whether the row has that id). Every link is verified in double precision. The search is
    approximate: each shard's recall is measured against brute force, and its beam is widened until it meets the
    target, at worst to the whole shard.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Duplicate rows link to each other and get the same result. Null ids are ignored for
    `component_id`; if all ids in a component are null, it is null and the rows are kept.
    """
    if not 0 < cosine <= 1 or settings.degree < 2:
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the degree at least 2."
        )

    def build_index(batch: pa.RecordBatch) -> Columns:
        return _build_shard(batch.sort_by("key"), cosine, settings)

    def search_shard_pair(batch: pa.RecordBatch) -> Columns:
        return _link_shards(
            batch.sort_by([("shard", "ascending"), ("position", "ascending")]),
            cosine,
            settings,
        )

    def compute_groups() -> DataFrame:
        nodes = collapse_duplicates(
            vectors.where(_is_valid_embedding(col("embedding"))), "vec_id", "embedding"
        )
        # Indexing is expensive relative to the data size, so fix the partition count to prevent AQE coalescing.
        num_partitions = shuffle_partitions(vectors.sparkSession)
        shard_keys = ["dimensions", "shard"]
        index = stage(
            map_groups(
                _assign_shards(nodes, settings)
                .repartition(num_partitions, *shard_keys)
                .groupBy(*shard_keys),
                build_index,
                _INDEX_SCHEMA,
            )
        )
        if _log.isEnabledFor(logging.INFO):
            _log.info(
                "Least audited recall: %s; widest beam: %s",
                *index.agg(F.min("recall"), F.max("beam")).first(),
            )

        paired = index.withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
        paired = paired.withColumns(
            {"lower": least("shard", "other"), "upper": greatest("shard", "other")}
        )
        pair_keys = ["dimensions", "lower", "upper"]
        return link_groups(
            nodes,
            map_groups(
                paired.repartition(num_partitions, *pair_keys).groupBy(*pair_keys),
                search_shard_pair,
                TALLY_SCHEMA,
            ),
        )

    def derive_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], "vec_id")
        is_representative = component_id.eqNullSafe(col("vec_id"))
        return {
            "n_links": zeroifnull(result["n_links"]),
            "component_id": component_id,
            "kept": is_representative,
        }

    return join_results(
        vectors,
        digest("embedding"),
        materialize_with_cleanup(vectors.sparkSession, compute_groups),
        derive_columns,
    )


def _is_valid_embedding(embedding: Column) -> Column:
    # NaN sorts above infinity, and a null component makes the condition null.
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(embedding, lambda value: value != 0)


def _assign_shards(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Hash-partition vectors into shards, choosing a shard count for each embedding dimension."""
    with_dimensions = nodes.withColumn("dimensions", size("embedding"))
    count = F.count("*")
    shards_for_capacity = ceil(
        count * greatest("dimensions", lit(2 * settings.degree)) / settings.shard_values
    )
    shards_for_parallelism = least(
        lit(settings.min_shards), floor(count / settings.min_shard_vectors)
    )
    shard_counts = with_dimensions.groupBy("dimensions").agg(
        greatest(shards_for_capacity, shards_for_parallelism)
        .cast("int")
        .alias("shards")
    )
    shard_id = pmod(xxhash64("key"), "shards").cast("int")
    return join_groups(with_dimensions, shard_counts, ["dimensions"]).withColumn(
        "shard", shard_id
    )


@dataclass(frozen=True)
class _Shard:
    """An HNSW graph and its clusters (`clumps`), the connected components of edges that meet the cosine threshold.

    A query that hits one node is verified against its whole cluster, so the beam can be narrower than a large cluster.
    """

    graph: SmallWorld
    clumps: np.ndarray
    cosine: float

    def find(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidates as (query indices, cluster ids). Uses brute force if the beam covers the whole shard."""
        batch_size = self.graph.in_step(beam)
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            if beam < len(self.clumps):
                nodes, cosines = self.graph.search(query_batch, beam)
            else:
                cosines = query_batch @ self.graph.vectors.T
                nodes = np.broadcast_to(np.arange(len(self.clumps)), cosines.shape)
            rows, columns = np.nonzero(cosines >= self.cosine - _COSINE_TOLERANCE)
            yield rows + start, self.clumps[nodes[rows, columns]]

    def audit(
        self, queries: np.ndarray, beam: int, target_recall: float
    ) -> tuple[int, float]:
        """Double `beam` until the queries reach `target_recall`, and return the final beam width and recall."""

        def find_pairs(width: int) -> np.ndarray:
            return np.concatenate(
                [_encode_unique_pairs(*hits) for hits in self.find(queries, width)]
            )

        ground_truth = find_pairs(len(self.clumps))
        while len(ground_truth) and beam < len(self.clumps):
            if (
                recall := np.isin(ground_truth, find_pairs(beam)).mean()
            ) >= target_recall:
                return beam, recall
            beam *= 2
        return beam, 1.0


def _build_shard(
    batch: pa.RecordBatch, cosine: float, settings: GraphSettings
) -> Columns:
    """Index a shard's vectors and check recall on worst-case queries, which lie right at the cosine threshold."""
    unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
    graph = SmallWorld.build(unit_vectors, settings.degree, settings.build_beam)
    num_nodes = len(unit_vectors)
    cluster_ids = np.arange(num_nodes)
    for neighbours in graph.layers[0].T:
        matched = np.flatnonzero(
            (neighbours != NONE)
            & (np.einsum("ij,ij->i", unit_vectors, unit_vectors[neighbours]) >= cosine)
        )
        cluster_ids = union_find(cluster_ids, matched, neighbours[matched])

    sample = _sample_evenly(unit_vectors, settings.audit_queries)
    orthogonal = np.random.default_rng(0).standard_normal(sample.shape, np.float32)
    orthogonal -= np.einsum("ij,ij->i", orthogonal, sample)[:, None] * sample
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    probes = _l2_normalize(cosine * sample + (1 - cosine**2) ** 0.5 * orthogonal)
    beam, recall = _Shard(graph, cluster_ids, cosine).audit(
        probes, settings.beam, settings.recall
    )

    # Each node's row concatenates its adjacency lists in layer order.
    source_nodes = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
    edges = np.concatenate(graph.layers)[np.argsort(source_nodes, kind="stable")]
    return {
        name: batch[name]
        for name in ("dimensions", "shards", "shard", "node", "copies", "embedding")
    } | {
        "position": np.arange(num_nodes),
        "edges": Ragged.of_sizes(
            edges.ravel(), np.bincount(source_nodes) * edges.shape[1]
        ).to_arrow(),
        "clump": cluster_ids,
        "beam": np.full(num_nodes, beam),
        "recall": np.full(num_nodes, recall),
    }


def _link_shards(
    batch: pa.RecordBatch, cosine: float, settings: GraphSettings
) -> Columns:
    """Find the links between two shards, or within one, and return their counts as `TALLY_SCHEMA` columns."""
    vectors = _to_scaled_matrix(batch["embedding"])
    shard_starts = run_starts(batch["shard"].to_numpy())
    unit_vectors = _l2_normalize(vectors)
    cluster_ids = batch["clump"].to_numpy() + np.repeat(
        shard_starts, np.diff(shard_starts, append=len(batch))
    )
    shard_slices = [
        slice(start, end)
        for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)])
    ]

    candidates = [
        (
            _encode_unique_pairs(cluster_ids, cluster_ids)
            if len(shard_slices) == 1
            else np.zeros(0, np.int64)
        )
    ]
    for index_slice, query_slice in zip(shard_slices, reversed(shard_slices)):
        graph = SmallWorld(
            unit_vectors[index_slice],
            _read_layers(batch["edges"][index_slice], settings.degree),
        )
        shard = _Shard(graph, cluster_ids[index_slice], cosine)
        beam = batch["beam"][index_slice.start].as_py()
        beam, _ = shard.audit(
            _sample_evenly(unit_vectors[query_slice], settings.audit_queries),
            beam,
            settings.recall,
        )
        for query_indices, matched_clusters in shard.find(
            unit_vectors[query_slice], beam
        ):
            query_clusters = cluster_ids[query_slice][query_indices]
            candidates.append(
                _encode_unique_pairs(
                    np.minimum(query_clusters, matched_clusters),
                    np.maximum(query_clusters, matched_clusters),
                )
            )

    tally = LinkTally(batch["node"].to_numpy(), batch["copies"].to_numpy())
    for left, right in _verify_links(
        vectors, cluster_ids, np.unique(np.concatenate(candidates)), cosine
    ):
        tally.add(left, right)
    return tally.rows()


def _verify_links(
    vectors: np.ndarray, cluster_ids: np.ndarray, pairs: np.ndarray, cosine: float
) -> Iterator[tuple]:
    """Compare the members of sorted cluster pairs in bounded blocks, yielding each verified link once."""
    members = Ragged.of_sizes(
        np.argsort(cluster_ids, kind="stable"),
        np.bincount(cluster_ids, minlength=len(cluster_ids)),
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    lower, upper = pairs >> 32, pairs & 0xFFFFFFFF
    is_nontrivial = (lower != upper) | (members.sizes[lower] > 1)
    lower = lower[is_nontrivial]
    upper = upper[is_nontrivial]
    starts = run_starts(lower)
    for cluster_id, paired_clusters in zip(lower[starts], np.split(upper, starts)[1:]):
        left_nodes, right_nodes = members.row(cluster_id), np.concatenate(
            [members.row(other_id) for other_id in paired_clusters]
        )
        right_matrix, block_size = vectors[right_nodes].T, max(
            1, _BLOCK_CELLS // len(right_nodes)
        )
        for block in (
            left_nodes[start : start + block_size]
            for start in range(0, len(left_nodes), block_size)
        ):
            left, right = np.nonzero(
                vectors[block]
                @ right_matrix
                / np.sqrt(squared_norms[block, None] * squared_norms[right_nodes])
                >= cosine
            )
            left, right = block[left], right_nodes[right]
            is_canonical = (cluster_ids[right] != cluster_id) | (left < right)
            yield left[is_canonical], right[is_canonical]


def _read_layers(edges: pa.Array, degree: int) -> list[np.ndarray]:
    adjacency = Ragged.from_arrow(edges)
    width = 2 * degree
    num_layers = len(layer_sizes(len(adjacency), degree))
    return [
        adjacency.part(layer * width, (layer + 1) * width).values.reshape(-1, width)
        for layer in range(num_layers)
    ]


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return a float64 matrix with each vector scaled losslessly by a power of two, so squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _sample_evenly(vectors: np.ndarray, max_rows: int) -> np.ndarray:
    """Return at most `max_rows` evenly spaced rows."""
    return vectors[:: -(-len(vectors) // max_rows)]


def _encode_unique_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first.astype(np.int64) << 32 | second)
