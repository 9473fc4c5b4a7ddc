"""Substring deduplication by grouping the digests of normalised text units across the corpus.

Units are lines or paragraphs. A passage pasted into the middle of a line changes that line's digest, so word n-grams
at content-defined anchors (winnowing: Schleimer, Wilkerson and Aiken, 2003) are also used as units.
Anchors may not cover a passage's boundaries, so every possible passage is additionally hashed there, and only there.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    sequence,
    struct,
    when,
)

from docketbell.llm.arrays import (
    Ragged,
    combine,
    concat_ranges,
    run_starts,
    sliding_reduce,
)
from docketbell.llm.frames import join_results, materialize_with_cleanup, document_key
from docketbell.llm.spans import (
    merge_spans,
    empty_spans,
    replace_spans,
    count_span_words,
)
from docketbell.llm.tasks import Batches, Columns, map_batches, split_batches
from docketbell.llm.words import ALPHANUMERIC, Words
from docketbell.operators.joins import semi_join
from docketbell.sources.storage import stage

# Minimum number of line feeds between two words that marks a unit boundary.
_LINE_FEEDS = {"line": 1, "paragraph": 2}

_UNIT_SCHEMA = (
    "rank long, fingerprint long, digest long, checksum long, again boolean, "
    "start int, end int, first_word int, end_word int"
)

# Parallel arrays of each unit's first word index, exclusive end index and digest.
Segments = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 32,
    passage_words: int | None = 50,
    keep_short_units: bool = True,
    rank_column: str = "doc_id",
) -> DataFrame:
    """Remove duplicate units from `text`, keeping the earliest occurrence of each.

    Units are compared as sequences of words: runs of letters and digits with A-Z lower-cased, ignoring whitespace and
    punctuation. Earliest means the lowest integer `rank_column`, then the lowest offset. Adjacent or overlapping
    duplicates are merged into spans. With `keep_short_units`, spans under `min_words` words are kept, which preserves
    common phrases. Without it, every later copy of a line or paragraph is removed, and `min_words` only sets the
    length of the anchor n-grams.

    Unless `passage_words` is None, every duplicate of at least that many words is removed in full, regardless of its
    position. Only duplicated words are ever removed.

    Adds `removed_spans`, with offsets into the original text, and `n_removed_words`.

    Null texts stay null and texts without words are unchanged. Null ranks sort last. Rows of equal rank are not
    deduplicated against each other, so duplicate rows get the same result. Long texts are never truncated.
    """
    if unit not in _LINE_FEEDS:
        raise ValueError(f"The unit must be one of {', '.join(_LINE_FEEDS)}.")
    if min_words < 1 or (passage_words is not None and passage_words < min_words):
        raise ValueError("min_words must be between 1 and passage_words.")
    key = document_key(rank_column)
    margin = (passage_words or min_words) - min_words
    texts = docs.select(key.alias("key"), "text")

    def hash_units(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            ngrams = (
                [_select_anchors(words.hashes, min_words, passage_words)]
                if passage_words
                else []
            )
            yield _extract_units(
                batch, words, [_split_blocks(words, _LINE_FEEDS[unit]), *ngrams], margin
            )

    def hash_passages(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            anchors = batch["anchors"].flatten().to_numpy()
            yield _extract_units(
                batch,
                words,
                [
                    _passages_for_anchors(
                        words.hashes, anchors, min_words, passage_words
                    )
                ],
                0,
            )

    def find_spans_to_remove() -> DataFrame:
        units = stage(
            map_batches(texts.select("key.*", "text"), hash_units, _UNIT_SCHEMA)
        )
        duplicates = stage(_find_duplicate_units(units))
        if margin:
            anchors = stage(_boundary_anchors(duplicates, min_words, margin))
            anchors_by_doc = semi_join(units, anchors, ["digest"]).groupBy(_unit_key())
            anchor_docs = texts.join(
                stage(anchors_by_doc.agg(collect_set("digest").alias("anchors"))), "key"
            )
            passages = stage(
                map_batches(
                    anchor_docs.select("key.*", "text", "anchors"),
                    hash_passages,
                    _UNIT_SCHEMA,
                )
            )
            duplicates = duplicates.union(_find_duplicate_units(passages))
        return _merge_duplicate_spans(duplicates, min_words if keep_short_units else 1)

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], empty_spans())
        return {
            "text": replace_spans(col("text"), spans),
            "removed_spans": spans,
            "n_removed_words": count_span_words(spans),
        }

    return join_results(
        docs,
        key,
        materialize_with_cleanup(docs.sparkSession, find_spans_to_remove),
        build_output_columns,
    )


def _unit_key() -> Column:
    return struct("rank", "fingerprint").alias("key")


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return the `key`, `digest` and `span` of each unit with an earlier occurrence in the same or another document."""
    first_seen = units.where(~col("again"))
    ranks = first_seen.groupBy("digest", "checksum").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    shared = stage(ranks.where(col("earliest") < col("latest")).drop("latest"))
    duplicates = (
        first_seen.join(shared, ["digest", "checksum"])
        .where(col("rank") > col("earliest"))
        .drop("earliest")
    )
    span = struct("start", "end", "first_word", "end_word").alias("span")
    return (
        duplicates.unionByName(units.where("again"))
        .select(_unit_key(), "digest", span)
        .distinct()
    )


def _merge_duplicate_spans(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent or overlapping duplicates per `key`, keeping the `spans` of at least `min_words` words."""
    spans_by_doc = duplicates.groupBy("key").agg(collect_list("span").alias("spans"))
    long_spans = F.filter(
        merge_spans(col("spans")),
        lambda span: span["end_word"] - span["first_word"] >= min_words,
    )
    return spans_by_doc.select("key", long_spans.alias("spans"))


def _boundary_anchors(duplicates: DataFrame, ngram_size: int, margin: int) -> DataFrame:
    """Return the `digest` of each anchor within `margin` words of a merged span's boundary.

    Any duplicate passage that extends past the span contains one of these anchors.
    """
    spans = stage(_merge_duplicate_spans(duplicates, ngram_size)).select(
        "key", inline("spans")
    )
    first = col("first_word")
    last = col("end_word") - ngram_size
    leading = when(first > 0, sequence(first, first + margin - 1)).otherwise(array())
    positions = spans.select(
        "key",
        explode(concat(leading, sequence(last - margin + 1, last))).alias("place"),
    )
    anchors = duplicates.withColumn("place", col("span.first_word")).join(
        positions, ["key", "place"], "left_semi"
    )
    return anchors.select("digest").dropna().distinct()


def _extract_units(
    docs: pa.RecordBatch, words: Words, segments: list[Segments], margin: int
) -> Columns:
    """Build the unit rows for a batch of documents, flagging within-document duplicates with `again`.

    These duplicates need no corpus-wide grouping. They are merged into ranges with a null digest, and emitted
    individually only within `margin` words of a range boundary.
    """
    first, end, digest = map(np.concatenate, zip(*segments))
    order = np.argsort(first, kind="stable")
    first = first[order]
    end = end[order]
    digest = digest[order]

    is_dup = pd.Index(combine(words.rows_of(first), digest)).duplicated()
    range_first, range_end = _merge_overlapping_ranges(first[is_dup], end[is_dup])
    range_idx = np.searchsorted(range_first, first[is_dup], "right") - 1
    keep = ~is_dup
    keep[is_dup] = (
        np.minimum(
            first[is_dup] - range_first[range_idx], range_end[range_idx] - end[is_dup]
        )
        < margin
    )
    digest = np.concatenate([digest[keep], np.zeros(len(range_first), np.uint64)])
    is_dup = np.concatenate([is_dup[keep], np.ones(len(range_first), bool)])
    first = np.concatenate([first[keep], range_first])
    end = np.concatenate([end[keep], range_end])

    # A unit includes trailing punctuation on the same line, and leading punctuation if it starts the line.
    newlines, line, newlines_before = _locate_line_feeds(words)
    start_byte = np.where(
        newlines_before[first] > 0,
        np.append(-1, newlines)[line[first]] + 1,
        words.starts[first],
    )
    end_byte = np.minimum(
        np.append(words.starts, newlines[-1])[end], newlines[line[end - 1]]
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words.hashes.values)]
    )
    rows = words.rows_of(first)
    return {
        "rank": docs["rank"].take(rows),
        "fingerprint": docs["fingerprint"].take(rows),
        "digest": pa.array(
            digest.view(np.int64),
            mask=np.arange(len(first)) >= len(first) - len(range_first),
        ),
        "checksum": (prefix_sums[end] - prefix_sums[first]).view(np.int64),
        "again": is_dup,
        "start": words.code_points(rows, start_byte),
        "end": words.code_points(rows, end_byte),
        "first_word": first - words.hashes.offsets[rows],
        "end_word": end - words.hashes.offsets[rows],
    }


def _locate_line_feeds(words: Words) -> tuple[np.ndarray, ...]:
    """Return the line feed offsets, each word's line index, and the number of line feeds since the previous word."""
    newlines = np.flatnonzero(words.text.values == ord("\n"))
    line = np.searchsorted(newlines, words.starts)
    return newlines, line, np.diff(line, prepend=-1)


def _split_blocks(words: Words, min_line_feeds: int) -> Segments:
    """Split words into blocks at each document start and after at least `min_line_feeds` line feeds."""
    hashes = words.hashes
    is_start = _locate_line_feeds(words)[-1] >= min_line_feeds
    blocks = Ragged(
        hashes.values,
        np.append(run_starts(np.cumsum(is_start), hashes.owners), len(is_start)),
    )
    return (
        blocks.offsets[:-1],
        blocks.offsets[1:],
        blocks.reduce(np.add, combine(blocks.positions, hashes.values)),
    )


def _select_anchors(words: Ragged, ngram_size: int, passage_words: int) -> Segments:
    """Select the n-gram with the minimum digest in each passage (winnowing), plus each document's first and last."""
    digests = sliding_reduce(words.values, ngram_size, combine)
    window_size = passage_words - ngram_size + 1
    passage_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.sizes - passage_words + 1, 0)
    )
    min_digests = np.zeros(len(digests) + window_size - 1, np.uint64)
    min_digests[passage_starts + window_size - 1] = sliding_reduce(
        digests, window_size, np.minimum
    )[passage_starts]
    is_anchor = sliding_reduce(min_digests, window_size, np.maximum) == digests
    eligible_docs = np.flatnonzero(words.sizes >= ngram_size)
    is_anchor[words.offsets[eligible_docs]] = is_anchor[
        words.offsets[eligible_docs + 1] - ngram_size
    ] = True
    first = np.flatnonzero(is_anchor)
    return first, first + ngram_size, digests[first]


def _passages_for_anchors(
    words: Ragged, anchors: np.ndarray, ngram_size: int, passage_words: int
) -> Segments:
    """Return every passage whose minimum n-gram digest is in `anchors`."""
    min_digests = sliding_reduce(
        sliding_reduce(words.values, ngram_size, combine),
        passage_words - ngram_size + 1,
        np.minimum,
    )
    first = concat_ranges(
        words.offsets[:-1], np.maximum(words.sizes - passage_words + 1, 0)
    )
    first = first[pd.Index(min_digests[first].view(np.int64)).isin(anchors)]
    return (
        first,
        first + passage_words,
        sliding_reduce(words.values, passage_words, combine)[first],
    )


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. The input must be sorted by start."""
    group_starts = np.flatnonzero(
        starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    )
    return starts[group_starts], np.maximum.reduceat(ends, group_starts)
