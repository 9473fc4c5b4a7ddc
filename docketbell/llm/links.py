"""Group similar rows into connected components without materializing the full edge list.

Exact duplicates are first collapsed into one node. Each task emits only per-node link counts and a spanning forest,
so the row count for a near-duplicate group scales with its members rather than its pairs.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from docketbell.llm.frames import digest, document_rank
from docketbell.llm.tasks import Columns
from docketbell.operators.components import connected_components
from docketbell.operators.joins import join_groups
from docketbell.sources.storage import stage

TALLY_SCHEMA = "node long, leader long, links long"

_MAX_PENDING_LINKS = 1 << 20


def collapse_duplicates(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Stage one `node` per distinct value, with its digest (`key`), row count (`copies`) and lowest id (`first_id`)."""
    grouped = df.groupBy(digest(value_column).alias("key"), value_column)
    deduplicated = grouped.agg(
        count("*").alias("copies"), F.min(col(id_column).cast("long")).alias("first_id")
    )
    return stage(deduplicated.withColumn("node", monotonically_increasing_id()))


class LinkTally:
    """Tracks link counts and connected components within one task, using memory linear in the number of nodes."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._leaders = np.arange(len(nodes))
        self._pending = [np.zeros((2, 0), np.int64)]
        self._pending_count = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> "LinkTally":
        """Record links given as node indices. Each link must be added exactly once across all tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._pending.append(np.stack([left, right]))
        self._pending_count += len(left)
        if self._pending_count > _MAX_PENDING_LINKS:
            self._connect()
        return self

    def rows(self) -> Columns:
        """Return the linked nodes as columns matching `TALLY_SCHEMA`."""
        self._connect()
        linked = np.flatnonzero(self._links)
        return {
            "node": self._nodes[linked],
            "leader": self._nodes[self._leaders[linked]],
            "links": self._links[linked],
        }

    def _connect(self) -> None:
        self._leaders = union_find(
            self._leaders, *np.concatenate(self._pending, axis=1)
        )
        self._pending, self._pending_count = self._pending[:1], 0


def union_find(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given links with vectorized union-find and return the lowest index in each node's component."""
    parents = parents.copy()
    while (needs_merge := parents[left] != parents[right]).any():
        left = parents[left[needs_merge]]
        right = parents[right[needs_merge]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def link_groups(nodes: DataFrame, tallies: DataFrame) -> DataFrame:
    """Merge the per-task tallies into connected components.

    Returns one row per node with `node`, `key`, `first_id`, `n_links` (the number of other rows directly linked to
    each of its rows, including exact duplicates), `component_id` (the lowest id in its component) and `leads` (true
    for one representative node per component).
    """
    tallies = stage(tallies)
    link_counts = tallies.groupBy("node").agg(F.sum("links").alias("links"))
    node_metadata = nodes.select("node", "key", "first_id", "copies")
    members = stage(
        connected_components(tallies.select("node", "leader"))
        .join(link_counts, "node")
        .join(node_metadata, "node")
    )
    representative = F.min(struct(document_rank("first_id"), "key", "first_id")).alias(
        "lead"
    )
    linked = join_groups(
        members, members.groupBy("group_id").agg(representative), ["group_id"]
    ).select("node", "links", "lead")
    return node_metadata.join(linked, "node", "left").select(
        "node",
        "key",
        "first_id",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("lead.first_id", "first_id").alias("component_id"),
        (isnull("lead") | (col("lead.key") == col("key"))).alias("leads"),
    )
