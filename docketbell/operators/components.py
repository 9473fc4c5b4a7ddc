"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from docketbell.functions.columns import rows_of
from docketbell.operators.joins import join_groups
from docketbell.sources.storage import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list, whatever their diameter.

    Returns `node`, `group_id` (the component's lowest id) and `group_size` for every node linked to another. Each
    iteration merges every node into a nearby leader, shrinking the node count by a constant factor for any graph
    shape, so iterations are logarithmic in number and progressively cheaper. A node's neighbours are aggregated but
    never collected into a list, and a hub contracts with all its spokes in one iteration.
    """
    edges = stage(_normalize_edges(edge_list.toDF("a", "b")))
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = stage(_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = stage(
            _normalize_edges(
                _map_to_roots(_map_to_roots(edges, "a", leaders), "b", leaders)
            )
        )

    roots = contractions.pop()
    while contractions:
        roots = _map_to_roots(contractions.pop(), "leader", roots)
    roots = stage(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_groups(roots, components, ["leader"]).drop("leader")


def star_links(members: DataFrame, keys: list[str], node_col: str) -> DataFrame:
    """Link each node to the lowest node with the same `keys`, connecting the group without generating all pairs."""
    hubs = members.groupBy(*keys).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    multi_node_groups = hubs.where(col("hub") != col("last")).drop("last")
    return (
        join_groups(members, multi_node_groups, keys)
        .where(col("hub") != col(node_col))
        .select("hub", node_col)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the lowest hash within two hops."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_leader = min_by("leader", hash_node("leader")).alias("leader")
    directed_edges = edges.select(
        rows_of({"node": col(src), "via": col(dst)} for src, dst in ("ab", "ba"))
    )
    min_hash_endpoint = when(
        hash_node("node") < hash_node("via"), col("node")
    ).otherwise(col("via"))
    one_hop_leaders = (
        directed_edges.withColumn("leader", min_hash_endpoint)
        .groupBy("via")
        .agg(min_hash_leader)
    )
    return (
        join_groups(directed_edges, one_hop_leaders, ["via"])
        .groupBy("node")
        .agg(min_hash_leader)
    )


def _map_to_roots(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each id in `column` with its leader, leaving ids without one unchanged."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_moved"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_moved", column))
        .select(*df.columns)
    )
