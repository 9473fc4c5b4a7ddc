"""Detect and remove benchmark contamination by scanning the corpus with a suffix automaton of the benchmark items."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from docketbell.llm.arrays import (
    Ragged,
    lists_by_row,
    range_pairs,
    concat_ranges,
    slices_by_weight,
)
from docketbell.llm.frames import temp_column_name
from docketbell.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    replace_spans,
    count_span_words,
)
from docketbell.llm.suffix_automaton import SuffixAutomaton
from docketbell.llm.tasks import Columns, text_udf
from docketbell.llm.words import ALPHANUMERIC, Words
from docketbell.sources.storage import stage

_AUTOMATON_WORDS = 400_000
_MATCH_SCHEMA = (
    f"n_words long, longest_match long, item_ids array<string>, spans {SPANS_SCHEMA}"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    item_coverage: float = 1.0,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that also appear in a benchmark item (`item_id`, `text`).

    Words are alphanumeric sequences, with A-Z lowercased. A shared span is a hit if it has at least `window_words`
    words or covers at least `item_coverage` of the item's words, so short items are also detected.

    Adds `n_words`, `n_hit` (number of words in hit spans), `hit_spans`, `item_ids` (distinct, as sorted strings) and
    `longest_match` (word count of the longest shared span, even if below the hit threshold).

    The corpus is not shuffled. Each pass sends automata for about `pass_bytes` of benchmark text to every executor.
    Larger benchmarks are split into multiple passes over the corpus, which does not affect the result.

    Null and empty texts have no words, and null or empty items never match. Texts are never truncated. Document rows
    are processed independently, regardless of id. Duplicate item ids are listed once, and a null id is listed as null.
    """
    match_col = temp_column_name()
    annotated = _with_matches(
        docs, benchmark, match_col, window_words, item_coverage, pass_bytes
    )
    fields = {
        name: col(match_col)[name] for name in ("n_words", "item_ids", "longest_match")
    }
    spans = col(match_col)["spans"]
    return annotated.withColumns(
        fields | {"n_hit": count_span_words(spans), "hit_spans": spans}
    ).drop(match_col)


def remove_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    item_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove the spans detected by `find_benchmark_overlap` from `text`, without adding columns.

    Documents with more than `max_hit_share` of their words in hit spans are dropped. All others are kept, including
    those with null or empty text.
    """
    match_col = temp_column_name()
    annotated = _with_matches(
        docs, benchmark, match_col, window_words, item_coverage, pass_bytes
    )
    spans = col(match_col)["spans"]
    retained = annotated.where(
        count_span_words(spans) <= max_hit_share * col(match_col)["n_words"]
    )
    return retained.withColumn("text", replace_spans(col("text"), spans)).drop(
        match_col
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window_words: int,
    item_coverage: float,
    pass_bytes: int,
) -> DataFrame:
    """Add a `_MATCH_SCHEMA` struct column that merges the matches from all benchmark passes."""
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window_words must be positive and item_coverage above 0 and at most 1."
        )
    items = (
        benchmark.where(length("text") > 0)
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_passes = total_bytes // pass_bytes + 1
    pass_col = temp_column_name()
    for pass_index in range(num_passes):
        pass_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_index
        ).toArrow()
        item_ids, texts = (values.combine_chunks() for values in pass_items.columns)
        matcher = _Matcher.of(item_ids, texts, window_words, item_coverage)
        results = [col(pass_col), col(output_col)] if pass_index else [col(pass_col)]
        merged_result = struct(
            results[0]["n_words"].alias("n_words"),
            array_max(array(*[result["longest_match"] for result in results])).alias(
                "longest_match"
            ),
            sort_array(
                array_distinct(concat(*[result["item_ids"] for result in results]))
            ).alias("item_ids"),
            merge_spans(concat(*[result["spans"] for result in results])).alias(
                "spans"
            ),
        )
        docs = (stage(docs) if pass_index else docs).withColumn(
            pass_col, text_udf(matcher.match, _MATCH_SCHEMA)("text")
        )
        docs = docs.withColumn(output_col, merged_result).drop(pass_col)
    return docs


@dataclass(frozen=True)
class _Windows:
    """Suffix automaton for a shard of items, annotated with their windows (the shortest spans that count as hits).

    `marks` maps each state to the indices of the items with a window at that state. `widths` holds each item's window
    size. `marked` maps each state to the nearest marked state on its suffix link chain, including itself, or to -1.
    """

    automaton: SuffixAutomaton
    widths: np.ndarray
    marks: Ragged
    marked: np.ndarray

    @classmethod
    def of(cls, items: Ragged, widths: np.ndarray) -> "_Windows":
        automaton = SuffixAutomaton.of(items)
        ends = np.flatnonzero(items.positions + 1 >= widths[items.owners])
        item_indices = items.owners[ends]
        marks = np.unique(
            automaton.shorten(automaton.stream(items)[0][ends], widths[item_indices])
            << 32
            | item_indices
        )
        marks = Ragged.of_sizes(
            marks.astype(np.int32),
            np.bincount(marks >> 32, minlength=len(automaton.links)),
        )
        # Append a sentinel so that index -1 maps to itself.
        marked = np.append(
            np.where(marks.sizes > 0, np.arange(len(marks)), automaton.links), -1
        ).astype(np.int32)
        while not np.array_equal(next_marked := marked[marked], marked):
            marked = next_marked
        return cls(automaton, widths, marks, marked)

    def scan(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match and widest window ending at each word, plus hits packed as `text << 32 | item`."""
        states, match_lengths = self.automaton.stream(texts)
        max_widths = np.zeros(len(states), np.int64)
        pairs = [np.zeros(0, np.int64)]
        positions = np.arange(len(states))
        states = self.marked[states]
        while (is_active := states >= 0).any():
            positions = positions[is_active]
            states = states[is_active]
            mark_starts = self.marks.offsets[states]
            for active_indices, mark_indices in range_pairs(
                mark_starts, self.marks.offsets[states + 1] - mark_starts
            ):
                word_indices = positions[active_indices]
                item_indices = self.marks.values[mark_indices]
                is_full_window = (
                    self.widths[item_indices] <= match_lengths[word_indices]
                )
                word_indices = word_indices[is_full_window]
                item_indices = item_indices[is_full_window]
                np.maximum.at(max_widths, word_indices, self.widths[item_indices])
                pairs.append(
                    np.unique(
                        (np.searchsorted(texts.offsets, word_indices, "right") - 1)
                        << 32
                        | item_indices
                    )
                )
            states = self.marked[self.automaton.links[states]]
        return match_lengths, max_widths, np.concatenate(pairs)


@dataclass(frozen=True)
class _Matcher:
    """Matcher for one benchmark pass. Automata are sharded to limit build memory and keyed by first item index."""

    item_ids: pa.Array
    shards: dict[int, _Windows]

    @classmethod
    def of(
        cls,
        item_ids: pa.Array,
        texts: pa.Array,
        window_words: int,
        item_coverage: float,
    ) -> "_Matcher":
        items = Words.of(texts, ALPHANUMERIC).hashes
        widths = np.clip(
            np.ceil(np.round(item_coverage * items.sizes, 9)), 1, window_words
        ).astype(np.int64)
        indices = np.arange(len(items))
        shards = slices_by_weight(items.sizes, _AUTOMATON_WORDS)
        return cls(
            item_ids,
            {
                shard.start: _Windows.of(items.take(indices[shard]), widths[shard])
                for shard in shards
            },
        )

    def match(self, texts: pa.Array) -> Columns:
        words = Words.of(texts, ALPHANUMERIC)
        max_lengths, max_widths = np.zeros((2, len(words.starts)), np.int64)
        pairs = np.zeros(0, np.int64)
        for item_offset, shard in self.shards.items():
            lengths, widths, shard_pairs = shard.scan(words.hashes)
            max_lengths = np.maximum(max_lengths, lengths)
            max_widths = np.maximum(max_widths, widths)
            pairs = np.union1d(pairs, shard_pairs + item_offset)
        list_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return {
            "n_words": words.hashes.sizes,
            "longest_match": words.hashes.reduce(np.maximum, max_lengths),
            "item_ids": pa.ListArray.from_arrays(
                list_offsets, self.item_ids.take(pairs.astype(np.int32))
            ),
            "spans": _hit_spans(words, max_widths),
        }


def _hit_spans(words: Words, max_widths: np.ndarray) -> pa.Array:
    """Merge matched windows into spans for each text. `max_widths` holds the widest window ending at each word."""
    ends = np.flatnonzero(max_widths)
    hit_indices = np.unique(
        concat_ranges(ends - max_widths[ends] + 1, max_widths[ends])
    )
    span_starts = np.flatnonzero(
        np.diff(hit_indices + words.rows_of(hit_indices), prepend=-2) > 1
    )
    first_words = hit_indices[span_starts]
    last_words = np.maximum.reduceat(hit_indices, span_starts)
    row_indices = words.rows_of(first_words)
    return lists_by_row(
        row_indices,
        len(words.hashes),
        start=words.code_points(row_indices, words.starts[first_words]),
        end=words.code_points(row_indices, words.ends[last_words]),
        first_word=first_words - words.hashes.offsets[row_indices],
        end_word=last_words + 1 - words.hashes.offsets[row_indices],
    )
