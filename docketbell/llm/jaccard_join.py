"""An exact Jaccard self-join on word shingles, with separate strategies for small and large sets.

This is the size-aware join of Deng, Tao and Li (2018), combined with prefix filtering. Small sets enumerate the
two-element subsets of their prefix and become candidates only if they share a subset. That takes quadratic work per
set, so large sets scan the inverted lists of single shingles and count overlaps instead. The size boundary between
the two is chosen to minimize the estimated cost on the input corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, log2, struct, zeroifnull

from docketbell.llm.arrays import Ragged, combine, range_pairs, slices_by_weight
from docketbell.llm.frames import (
    join_results,
    digest,
    materialize_with_cleanup,
    document_rank,
    temp_column_name,
)
from docketbell.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    collapse_duplicates,
    link_groups,
)
from docketbell.llm.set_filters import Profiles, Rarity, Threshold
from docketbell.llm.set_join import (
    Signatures,
    TaskLimits,
    Tokenize,
    count_tokens,
    find_candidates,
    prune_skewed_candidates,
    texts_to_compare,
    verify_candidates,
)
from docketbell.llm.tasks import Batches, Columns, map_batches, split_batches
from docketbell.llm.words import WHITESPACE_DELIMITED, Words, shingles
from docketbell.operators.joins import join_groups
from docketbell.operators.ordering import OrderedGroups
from docketbell.sources.storage import stage

_ANY_WORD = r"[^\x20\x09-\x0D]"
_PROFILE_SCHEMA = "node long, size long, home int, low long, high long, leading array<long>, subsets long, scan_cost double"
_SIZE_CLASSES_PER_DOUBLING = 8
_SIGNATURE_BATCH_SIZE = 1 << 17


def jaccard_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard `similarity` and group them into connected components.

    Words are delimited by ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is one
    shingle. Sets with at least `boundary` shingles count as large. The boundary defaults to a cost-based choice and
    never affects the result.

    Adds `n_shingles`, `n_links` (other directly linked rows, including exact duplicates) and `component_id` (the
    lowest `doc_id` in the component). There are no false negatives, and texts are never truncated.

    A null or blank text has no shingles and no links. Every row is a document, so duplicate rows link to each other.
    Null ids are ignored for `component_id`, which is null only if all ids in the component are null.
    """
    groups = _build_groups(
        docs, shingle_words, Threshold.of(similarity), boundary, limits
    )

    def derive_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": zeroifnull(result["size"]),
            "n_links": zeroifnull(result["n_links"]),
            "component_id": coalesce(result["component_id"], "doc_id"),
        }

    return join_results(docs, digest("text"), groups, derive_columns)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep the row with the lowest id in each `jaccard_groups` component, breaking ties by lowest text digest.

    Rows with the same id and text are deduplicated. Otherwise, all documents without words are kept.
    """
    key_column = temp_column_name()
    leader_column = temp_column_name()

    def build_join_key(id_column: str, text_digest: Column) -> Column:
        return struct(
            document_rank(id_column).alias("rank"), text_digest.alias("digest")
        )

    groups = _build_groups(docs, shingle_words, Threshold.of(similarity), None, limits)
    leaders = groups.where("leads").select(
        build_join_key("first_id", col("key")).alias(key_column),
        col("leads").alias(leader_column),
    )
    joined = (
        docs.withColumn(key_column, build_join_key("doc_id", digest("text")))
        .dropDuplicates([key_column])
        .join(leaders, key_column, "left")
    )
    return joined.where(
        col(leader_column) | isnull("text") | ~col("text").rlike(_ANY_WORD)
    ).drop(key_column, leader_column)


def choose_boundary(
    sizes: np.ndarray, subset_costs: np.ndarray, scan_costs: np.ndarray
) -> int:
    """Return the minimum size to treat as large, given both methods' costs for buckets starting at ascending `sizes`."""
    savings = np.concatenate([[0], np.cumsum(scan_costs - subset_costs)])
    return int(np.append(sizes, 2**31)[np.argmax(savings)])


def _build_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: Threshold,
    boundary: int | None,
    limits: TaskLimits,
) -> DataFrame:
    """Return `link_groups` for the distinct non-blank texts, with the `size` of each shingle set."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def tokenize(texts: pa.Array) -> Ragged:
        return shingles(Words.of(texts, WHITESPACE_DELIMITED).hashes, shingle_words)

    def tally_links(
        batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> Columns:
        return (
            LinkTally(batch["node"].to_numpy(), batch["copies"].to_numpy())
            .add(left, right)
            .rows()
        )

    def compute_groups() -> DataFrame:
        nodes = collapse_duplicates(
            docs.where(col("text").rlike(_ANY_WORD)), "doc_id", "text"
        )
        token_frequencies = count_tokens(nodes, tokenize)
        profiles = _build_profiles(nodes, tokenize, token_frequencies, threshold)
        candidates = _generate_candidates(
            profiles, token_frequencies, threshold, boundary, limits
        )
        # A cluster's most likely original is the text with the most exact duplicates, with ties broken by lowest id.
        precedence = struct(-col("copies"), "first_id").alias("precedence")
        texts = texts_to_compare(
            candidates, nodes.select("node", "text", "copies", precedence), limits
        )
        candidates, cliques = prune_skewed_candidates(
            candidates, texts, tokenize, ["precedence"], threshold.halfway(), limits
        )
        tallies = verify_candidates(
            candidates, texts, tokenize, tally_links, TALLY_SCHEMA, threshold, limits
        )
        if cliques is not None:
            tallies = tallies.union(_tally_cliques(cliques))
        return link_groups(nodes, tallies).join(profiles.select("node", "size"), "node")

    return materialize_with_cleanup(docs.sparkSession, compute_groups)


def _tally_cliques(cliques: DataFrame) -> DataFrame:
    """Count the links in each clique of matching sets, including only pairs whose smaller set has `resides` true."""
    copies = col("copies")
    is_resident = col("resides").cast("long")
    by_size = OrderedGroups.of(cliques, ["home"], ["size", "node"])
    running_totals = (
        by_size.total("so_far", copies)
        .total("residents_so_far", is_resident * copies)
        .rows()
    )
    running_totals = join_groups(
        running_totals,
        stage(cliques.groupBy("home").agg(F.sum(copies).alias("all"))),
        ["home"],
    )
    link_count = col("residents_so_far") + is_resident * (
        col("all") - col("so_far") - copies
    )
    return running_totals.select(
        "node", col("pivot.node").alias("leader"), link_count.alias("links")
    )


def _build_profiles(
    nodes: DataFrame,
    tokenize: Tokenize,
    token_frequencies: Rarity,
    threshold: Threshold,
) -> DataFrame:
    """Stage each set's profile, with its number of `subsets` and the `scan_cost` of writing and scanning postings."""

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            profiles = Profiles.of(
                batch["node"].to_numpy(),
                token_frequencies.order(tokenize(batch["text"])),
                threshold,
            )
            prefix = profiles.leading.part(0, threshold.prefix(profiles.size))
            yield {
                "node": profiles.node,
                "size": profiles.size,
                "home": profiles.home,
                "low": profiles.low.view(np.int64),
                "high": profiles.high.view(np.int64),
                "leading": profiles.leading.to_arrow(),
                "subsets": prefix.sizes * (prefix.sizes + 1) // 2,
                "scan_cost": prefix.reduce(
                    np.add, 1 + token_frequencies.frequency(prefix.values)
                ),
            }

    return stage(
        map_batches(nodes.select("node", "text"), profile_batches, _PROFILE_SCHEMA)
    )


def _generate_candidates(
    profiles: DataFrame,
    token_frequencies: Rarity,
    threshold: Threshold,
    boundary: int | None,
    limits: TaskLimits,
) -> DataFrame:
    # Safe to collect: sizes fit in 31 bits, so there are fewer than 256 buckets.
    size_buckets = profiles.groupBy(
        floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    ).agg(
        F.min("size").alias("size"),
        F.sum(col("subsets").cast("double")).alias("subsets"),
        F.sum("scan_cost").alias("scan_cost"),
        F.sum(F.size("leading")).alias("singles"),
    )
    size_buckets = size_buckets.toArrow().sort_by("size")
    sizes, subset_counts, scan_costs, token_counts = (
        size_buckets[name].to_numpy()
        for name in ("size", "subsets", "scan_cost", "singles")
    )
    min_large_size = (
        choose_boundary(sizes, subset_counts, scan_costs)
        if boundary is None
        else boundary
    )

    def compute_signatures(batches: Batches) -> Iterator[Signatures]:
        for batch in batches:
            for row_slice in slices_by_weight(
                batch["leading"].value_lengths().to_numpy(), _SIGNATURE_BATCH_SIZE
            ):
                yield from _generate_signatures(
                    _read_profiles(batch[row_slice]),
                    token_frequencies,
                    threshold,
                    min_large_size,
                )

    def get_min_hits(size: np.ndarray) -> np.ndarray:
        return np.where(size < min_large_size, 1, threshold.least_hits(size))

    num_postings = int(subset_counts[sizes < min_large_size].sum() + token_counts.sum())
    return find_candidates(
        profiles, compute_signatures, get_min_hits, num_postings, threshold, limits
    )


def _read_profiles(batch: pa.RecordBatch) -> Profiles:
    node, size, home, low, high = (
        batch[name].to_numpy() for name in ("node", "size", "home", "low", "high")
    )
    leading = Ragged.from_arrow(batch["leading"])
    leading = Ragged(leading.values.view(np.uint64), leading.offsets)
    return Profiles(
        node, size, home, low.view(np.uint64), high.view(np.uint64), leading
    )


def _generate_signatures(
    profiles: Profiles,
    token_frequencies: Rarity,
    threshold: Threshold,
    min_large_size: int,
) -> Iterator[Signatures]:
    tokens, rows, unshared = profiles.single_tokens()
    size = profiles.size[rows]
    position = profiles.leading.positions
    frequency = token_frequencies.frequency(tokens)

    # The inverted lists also include small sets that could match a large one, and sets too small to have a token pair.
    is_indexed = (size >= threshold.least_partner(min_large_size)) | (size == 1)
    yield Signatures(
        profiles,
        tokens[is_indexed],
        rows[is_indexed],
        unshared[is_indexed],
        frequency[is_indexed],
    )

    # The first two shingles shared by matching sets are at most one position past the end of their prefixes.
    num_preceding = np.where(
        (size < min_large_size) & (position <= threshold.prefix(size)), position, 0
    )
    for second, first in range_pairs(profiles.leading.offsets[rows], num_preceding):
        keys = combine(tokens[first], tokens[second])
        list_lengths = np.minimum(frequency[first], frequency[second])
        yield Signatures(
            profiles, keys, rows[second], position[second] - 1, list_lengths
        )
