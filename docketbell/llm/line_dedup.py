"""Exact and near-duplicate line removal using an exact set-similarity join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    zeroifnull,
)

from docketbell.llm.arrays import Ragged, run_starts
from docketbell.llm.frames import (
    LAST_RANK,
    join_results,
    materialize_with_cleanup,
    document_key,
    explode_keyed,
    with_derived_columns,
)
from docketbell.llm.set_filters import Profiles, Threshold
from docketbell.llm.set_join import (
    Signatures,
    TaskLimits,
    count_tokens,
    find_candidates,
    prune_skewed_candidates,
    texts_to_compare,
    verify_candidates,
)
from docketbell.llm.tasks import Batches, Columns, split_batches
from docketbell.llm.words import ALPHANUMERIC, Words
from docketbell.sources.storage import stage

_ANY_WORD = r"[A-Za-z0-9\P{ASCII}]"
_REMOVED_LINES_SCHEMA = "array<struct<line: int, match_doc_id: long, match_line: int>>"


def remove_similar_lines(
    docs: DataFrame, *, similarity: float = 0.8, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove lines from `text` whose word-set Jaccard similarity to an earlier line is at least `similarity`.

    Lines are split on line feeds and ordered by `doc_id`, then by position. Words are runs of letters and digits, with
    A-Z lower-cased. An earlier line counts as a match even if it is also removed. The join is exact: words are sorted
    rarest first, candidates pass the prefix, positional and length filters, and each is verified on its full word set.

    Adds `n_lines` (before removal) and `removed_lines`, which holds each removed `line` (zero-based) with the
    `match_doc_id` and `match_line` of its earliest match.

    Lines without words are kept. A null text stays null and has no lines; a text with all lines removed becomes empty.
    Null ids sort last. Rows that share an id are interleaved by line number, and lines at the same position tie, so
    duplicate rows get the same result. Long lines are not truncated.
    """
    threshold = Threshold.of(similarity)
    removals = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, threshold, limits)
    )
    empty_array = array().cast(_REMOVED_LINES_SCHEMA)
    annotated = join_results(
        docs,
        document_key(),
        removals,
        lambda result: {"removed_lines": coalesce(result["lines"], empty_array)},
    )

    def drop_removed_lines(lines: Column) -> dict[str, Column]:
        kept_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), col("removed_lines.line")
        )
        text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
        return {"text": text, "n_lines": zeroifnull(array_size(lines))}

    return with_derived_columns(annotated, split("text", "\n"), drop_removed_lines)


def _find_lines_to_remove(
    docs: DataFrame, threshold: Threshold, limits: TaskLimits
) -> DataFrame:
    """Return the `lines` to remove for each document `key`."""
    lines = explode_keyed(docs, document_key(), split("text", "\n")).toDF(
        "key", "line", "text"
    )
    lines = lines.where(col("text").rlike(_ANY_WORD)).withColumn(
        "place", struct("key.rank", "line")
    )
    distinct_lines = lines.groupBy("text").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    distinct_lines = stage(
        distinct_lines.withColumn("node", monotonically_increasing_id())
    )

    repeated = distinct_lines.select("node", "first", "copies", _line_digest()).join(
        _earliest_matches(distinct_lines, threshold, limits), "node", "left"
    )
    repeated = repeated.where((col("copies") > 1) | isnotnull("match"))
    originals = stage(
        repeated.select("digest", coalesce("match", "first").alias("original"))
    )
    duplicates = lines.select("key", "place", _line_digest()).join(originals, "digest")
    removal = struct(
        "place.line",
        nullif("original.rank", lit(LAST_RANK)).alias("match_doc_id"),
        col("original.line").alias("match_line"),
    )
    duplicates = (
        duplicates.where(col("original") < col("place"))
        .select("key", removal.alias("removal"))
        .distinct()
    )
    return duplicates.groupBy("key").agg(
        sort_array(collect_list("removal")).alias("lines")
    )


def _earliest_matches(
    distinct_lines: DataFrame, threshold: Threshold, limits: TaskLimits
) -> DataFrame:
    """Return the position of the earliest preceding near-duplicate for each distinct line that has one."""
    token_counts = count_tokens(distinct_lines, _word_hashes)

    def build_prefix_signatures(batches: Batches) -> Iterator[Signatures]:
        for batch in split_batches(batches):
            profiles = Profiles.of(
                batch["node"].to_numpy(),
                token_counts.order(_word_hashes(batch["text"])),
                threshold,
            )
            tokens, rows, unshared = profiles.single_tokens()
            yield Signatures(
                profiles, tokens, rows, unshared, token_counts.frequency(tokens)
            )

    n_postings = threshold.prefix(token_counts.tokens) + distinct_lines.count()
    texts = distinct_lines.select("node", "text")
    candidates = find_candidates(
        texts,
        build_prefix_signatures,
        threshold.least_hits,
        n_postings,
        threshold,
        limits,
    )
    candidate_lines = texts_to_compare(
        candidates,
        distinct_lines.select("node", "text", "first.rank", "first.line"),
        limits,
    )
    candidates, pivot_matches = prune_skewed_candidates(
        candidates, candidate_lines, _word_hashes, ["rank", "line"], threshold, limits
    )
    matches = verify_candidates(
        candidates,
        candidate_lines,
        _word_hashes,
        _select_duplicate_lines,
        "node long, rank long, line int",
        threshold,
        limits,
    )
    if pivot_matches is not None:
        # The pivot is the earliest line in its skewed group, so a line matching it has no earlier match in that group.
        duplicates = pivot_matches.where(
            struct("rank", "line") > col("pivot").dropFields("node")
        )
        matches = matches.union(duplicates.select("node", "pivot.rank", "pivot.line"))
    return matches.groupBy("node").agg(F.min(struct("rank", "line")).alias("match"))


def _select_duplicate_lines(
    lines: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Return one row per line that matches an earlier line, with the position of its earliest match."""
    node, rank, line = (lines[name].to_numpy() for name in ("node", "rank", "line"))
    order = np.lexsort((line, rank))
    position_starts = run_starts(rank[order], line[order])
    sort_rank = np.empty(len(order), np.int64)
    sort_rank[order] = np.repeat(
        position_starts, np.diff(position_starts, append=len(order))
    )
    earliest_rank = sort_rank.copy()
    np.minimum.at(earliest_rank, left, sort_rank[right])
    np.minimum.at(earliest_rank, right, sort_rank[left])
    is_duplicate = earliest_rank < sort_rank
    match_indices = order[earliest_rank[is_duplicate]]
    return {
        "node": node[is_duplicate],
        "rank": rank[match_indices],
        "line": line[match_indices],
    }


def _word_hashes(lines: pa.Array) -> Ragged:
    return Words.of(lines, ALPHANUMERIC).hashes


def _line_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")
