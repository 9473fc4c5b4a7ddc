"""Distributed stages of an exact Jaccard self-join over distinct texts.

1. Count token frequencies to define a global token order.
2. Shuffle compact postings, rather than texts, by signature. Each task scans a bucket of complete posting lists; a
   list that is too long for one task is split into tiles.
3. In skewed groups of near-duplicates, compare each set with a single pivot. This resolves all pairs of sets close
   to the pivot in linear time.
4. Shuffle only the remaining candidates' texts by the partition key (`home`) of their potential matches, again in
   tiles, and compute exact overlaps. Matches are aggregated within each task, so no stage emits pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from docketbell.llm.arrays import Ragged, combine, mix64, range_pairs, run_starts
from docketbell.llm.frames import shuffle_partitions
from docketbell.llm.set_filters import (
    NUM_COUNTERS,
    POSTING_DTYPE,
    Profiles,
    Rarity,
    Threshold,
    counter_index,
    distinct_tokens,
    intersection_sizes,
    scan_posting_lists,
)
from docketbell.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    split_batches,
    text_udf,
    rebatch_by_key,
)
from docketbell.operators.joins import join_groups, semi_join
from docketbell.sources.storage import stage

Tokenize = Callable[[pa.Array], Ragged]
Summarise = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns]

_COUNTER_BLOCKS = 256
_COUNTER_DTYPE = np.dtype([("slot", "u2"), ("count", "i8")])
_BUFFERED_POSTINGS = 1 << 19
_VERIFY_BATCH_SIZE = 128


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds in memory. They affect the execution plan, never the result."""

    bucket_postings: int = 150_000
    list_postings: int = 500_000
    tile_sets: int = 1024
    tile_tokens: int = 400_000


@dataclass(frozen=True)
class Signatures:
    """Inverted index entries for a batch of sets.

    Each entry has a posting list key (`keys`) and expected length (`lengths`), the set's row in `profiles` (`rows`),
    and the number of its tokens that another set must lack if this is their first shared list (`unshared`).
    """

    profiles: Profiles
    keys: np.ndarray
    rows: np.ndarray
    unshared: np.ndarray
    lengths: np.ndarray


def count_tokens(texts: DataFrame, tokenize: Tokenize) -> Rarity:
    """Count token frequencies in `text`. Each process holds at most one counter table, regardless of corpus size."""

    def pack_counts(counts: np.ndarray) -> Columns:
        packed = {}
        for block_id, block in enumerate(counts.reshape(_COUNTER_BLOCKS, -1)):
            if len(slots := np.flatnonzero(block)):
                packed[block_id] = _pack(
                    np.rec.fromarrays([slots, block[slots]], _COUNTER_DTYPE)
                )
        return {"block": list(packed), "counters": list(packed.values())}

    def sum_counts(batches: Batches) -> np.ndarray:
        counts = np.zeros((_COUNTER_BLOCKS, NUM_COUNTERS // _COUNTER_BLOCKS), np.int64)
        for batch in batches:
            for block_id, counters in zip(
                batch["block"].to_pylist(), _unpack(batch["counters"], _COUNTER_DTYPE)
            ):
                counts[block_id, counters["slot"]] += counters["count"]
        return counts.reshape(-1)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in split_batches(batches):
            np.add.at(counts, counter_index(tokenize(batch["text"]).values), 1)
        yield pack_counts(counts)

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        yield pack_counts(sum_counts(batches))

    schema = "block int, counters binary"
    num_partitions = shuffle_partitions(texts.sparkSession)
    partial = map_batches(
        texts.select("text").coalesce(num_partitions), count_partition, schema
    )
    return Rarity.of(
        sum_counts(
            map_batches(partial.repartition("block"), merge_counts, schema)
            .toArrow()
            .to_batches()
        )
    )


def find_candidates(
    df: DataFrame,
    signature_fn: Callable[[Batches], Iterator[Signatures]],
    min_hits: Callable[[np.ndarray], np.ndarray],
    expected_postings: int,
    threshold: Threshold,
    limits: TaskLimits,
) -> DataFrame:
    """Generate and stage the candidates to verify.

    Returns `home`, `node`, `size`, and flags for the probe side (`visits`) and build side (`resides`) of that home key.
    `min_hits` maps a set's size to the minimum number of signatures it shares with any match.
    """
    num_buckets = expected_postings // limits.bucket_postings + 1

    def emit_postings(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for chunk in chain.from_iterable(
            _partition_postings(sigs, threshold, num_buckets, limits)
            for sigs in signature_fn(batches)
        ):
            buffer.append(chunk)
            if sum(len(bucket) for bucket, _ in buffer) > _BUFFERED_POSTINGS:
                yield _pack_buckets(buffer)
                buffer = []
        if buffer:
            yield _pack_buckets(buffer)

    def scan_bucket(bucket: pa.RecordBatch) -> Columns:
        pdf = scan_posting_lists(
            np.concatenate(list(_unpack(bucket["postings"], POSTING_DTYPE))), threshold
        )
        return {name: pdf[name].to_numpy() for name in pdf} | {
            "needed": min_hits(pdf["size"].to_numpy())
        }

    packed_postings = map_batches(df, emit_postings, "bucket long, postings binary")
    schema = "home int, node long, size long, hits long, resides boolean, needed long"
    grouped = map_groups(
        packed_postings.groupBy("bucket"), scan_bucket, schema
    ).groupBy("home", "node", "size")
    candidates = grouped.agg(
        (F.sum("hits") >= F.max("needed")).alias("visits"),
        F.max("resides").alias("resides"),
    )
    return stage(candidates.where(col("visits") | col("resides")))


def texts_to_compare(
    candidates: DataFrame, texts: DataFrame, limits: TaskLimits
) -> DataFrame:
    """Stage only the rows of `texts` that need verification, so that later steps do not shuffle the rest."""
    active_candidates = join_groups(
        candidates, _grid_dimensions(candidates, limits), ["home"]
    )
    return stage(semi_join(texts, active_candidates, ["node"]))


def prune_skewed_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    tokenize: Tokenize,
    order_by: Sequence[str],
    pivot_threshold: Threshold,
    limits: TaskLimits,
) -> tuple[DataFrame, DataFrame | None]:
    """Prune the candidates of skewed home keys by comparing each set with a pivot.

    A key's pivot is its first set by `order_by`, and its core is the sets that match the pivot at `pivot_threshold`.

    Returns the candidates without the pairs inside a core, and the core rows (None if no key is skewed). Core rows
    have the columns of `candidates` and `texts` except `text`, plus `pivot`, a struct of `order_by` and `node`.
    """
    skewed_keys = stage(
        _grid_dimensions(candidates, limits)
        .where(least("rows", "columns") > 1)
        .select("home")
    )
    if skewed_keys.isEmpty():
        return candidates, None

    def compare_with_pivot(member_texts: pa.Array, pivot_texts: pa.Array) -> Columns:
        sets, pivots = (
            distinct_tokens(tokenize(side)) for side in (member_texts, pivot_texts)
        )
        overlap = sets.reduce(
            np.add,
            np.isin(
                combine(sets.owners, sets.values), combine(pivots.owners, pivots.values)
            ),
        )
        return {
            "close": overlap >= pivot_threshold.least_overlap(sets.sizes, pivots.sizes)
        }

    members = stage(join_groups(candidates, skewed_keys, ["home"]).join(texts, "node"))
    sort_key = struct(*order_by, "node")
    pivots = members.groupBy("home").agg(
        F.min(sort_key).alias("pivot"), min_by("text", sort_key).alias("pivot_text")
    )
    is_close = text_udf(compare_with_pivot, "close boolean")("text", "pivot_text")[
        "close"
    ]
    members = stage(
        join_groups(members, stage(pivots), ["home"])
        .withColumn("core", is_close)
        .drop("text", "pivot_text")
    )

    # Split each skewed key in two: non-core probes against all build rows, and core probes against non-core build rows.
    is_probe, is_build, in_core = map(col, ("visits", "resides", "core"))
    splits = [
        (is_probe & ~in_core, is_build),
        (is_probe & in_core, is_build & ~in_core),
    ]
    remaining = join_groups(candidates, skewed_keys, ["home"], "left_anti")
    for split_id, side_flags in enumerate(splits, 1):
        remaining = remaining.union(
            members.select(col("home") + (split_id << 32), "node", "size", *side_flags)
        )
    return remaining.where(is_probe | is_build), members.where(in_core)


def verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    tokenize: Tokenize,
    summarise: Summarise,
    schema: str,
    threshold: Threshold,
    limits: TaskLimits,
) -> DataFrame:
    """Compare probe-side and build-side sets exactly, and aggregate matches with `summarise` into rows of `schema`.

    `texts` must have `node`, `text` and any other columns `summarise` needs. `summarise` receives a batch of those rows
    and the matches as two arrays of row indexes. Each match is found once, under the home key of its smaller set.
    """

    def verify_tiles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile", _VERIFY_BATCH_SIZE):
            sets = distinct_tokens(tokenize(batch["text"]))
            # Salt tokens with their tile ID so that many small tiles can be compared in one pass.
            sets = Ragged(
                sets.values ^ batch["tile"].to_numpy().view(np.uint64)[sets.owners],
                sets.offsets,
            )
            probe_idx, build_idx = (
                np.flatnonzero(batch[side_col]) for side_col in ("visits", "resides")
            )
            size, node = sets.sizes, batch["node"].to_numpy()
            overlap = intersection_sizes(sets.take(probe_idx), sets.take(build_idx))
            left, right = np.nonzero(
                overlap
                >= threshold.least_overlap(size[probe_idx, None], size[build_idx])
            )
            left, right = probe_idx[left], build_idx[right]
            is_larger = (size[left] > size[right]) | (
                (size[left] == size[right]) & (node[left] > node[right])
            )
            yield summarise(batch, left[is_larger], right[is_larger])

    tiled_texts = (
        _assign_tiles(candidates, limits)
        .join(texts, "node")
        .select(*texts.columns, inline("tiles"))
    )
    # Verification is expensive for its input size, so set the partition count explicitly to prevent AQE coalescing.
    by_tile = tiled_texts.repartition(
        shuffle_partitions(texts.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return map_batches(by_tile, verify_tiles, schema)


def _grid_dimensions(candidates: DataFrame, limits: TaskLimits) -> DataFrame:
    """Compute the `rows` and `columns` of size-bounded tiles for each home key with both a probe and a build side."""
    tile_fraction = least(
        greatest(col("size") / limits.tile_tokens, lit(1 / limits.tile_sets)), lit(1)
    )
    grids = candidates.groupBy("home").agg(
        ceil(F.sum(when(col("visits"), tile_fraction))).alias("rows"),
        ceil(F.sum(when(col("resides"), tile_fraction))).alias("columns"),
    )
    return grids.dropna()


def _assign_tiles(candidates: DataFrame, limits: TaskLimits) -> DataFrame:
    """Assign each probe-side set to one row of its home key's tile grid, and each build-side set to one column."""
    probe_row, build_column = (
        pmod(xxhash64("node"), count_col) for count_col in ("rows", "columns")
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(
            xxhash64("home", row, column).alias("tile"),
            (col("visits") & (row == probe_row)).alias("visits"),
            (col("resides") & (column == build_column)).alias("resides"),
        )

    def replicate(
        side_col: str, count_col: str, func: Callable[[Column], Column]
    ) -> Column:
        return transform(
            when(col(side_col), sequence(lit(0), col(count_col) - 1)).otherwise(
                array()
            ),
            func,
        )

    tiles = array_union(
        replicate("visits", "columns", lambda column: make_tile(probe_row, column)),
        replicate("resides", "rows", lambda row: make_tile(row, build_column)),
    )
    return join_groups(
        candidates, _grid_dimensions(candidates, limits), ["home"]
    ).select("node", tiles.alias("tiles"))


def _partition_postings(
    signatures: Signatures, threshold: Threshold, num_buckets: int, limits: TaskLimits
) -> Iterator[tuple]:
    """Yield bounded chunks of bucket IDs and postings for the signatures that pass the prefix filter.

    Oversized posting lists are sharded, and each pair of shards gets its own bucket.
    """
    profiles = signatures.profiles
    size = profiles.size[signatures.rows]
    max_match_size = threshold.reach(size, signatures.unshared)
    num_shards = np.ceil(signatures.lengths / limits.list_postings).astype(np.int64)
    num_shards[max_match_size < threshold.least_partner(size)] = 0

    for entry, other_shard in range_pairs(np.zeros_like(num_shards), num_shards):
        postings = profiles.postings(signatures.rows[entry], max_match_size[entry])
        keys = mix64(signatures.keys[entry])
        postings["key"] = keys.astype(np.uint32)
        bucket = (keys >> 32) % np.uint64(num_buckets)
        sharded = np.flatnonzero(num_shards[entry] > 1)
        shard = (mix64(postings["node"][sharded]) >> 1).view(np.int64) % num_shards[
            entry[sharded]
        ]
        lower = np.minimum(shard, other_shard[sharded])
        upper = np.maximum(shard, other_shard[sharded])
        bucket[sharded] = combine(combine(keys[sharded], lower), upper)
        yield bucket.view(np.int64), postings


def _pack_buckets(chunks: list[tuple[np.ndarray, ...]]) -> Columns:
    """Group postings by bucket and serialise them into one row per bucket."""
    buckets, postings = map(np.concatenate, zip(*chunks))
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    groups = np.split(order, starts)[1:]
    return {
        "bucket": buckets[order[starts]],
        "postings": [_pack(postings[group]) for group in groups],
    }


def _pack(records: np.ndarray) -> bytes:
    """Serialise records by byte plane, so that shuffle compression removes the unused high bytes."""
    return (
        np.frombuffer(records.tobytes(), np.uint8).reshape(len(records), -1).T.tobytes()
    )


def _unpack(packed: pa.Array, dtype: np.dtype) -> Iterator[np.ndarray]:
    for value in packed:
        planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        yield np.frombuffer(planes.T.tobytes(), dtype)
