"""Column expressions for text spans. All run in time linear in the text length, apart from sorting the spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    concat,
    decode,
    encode,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Code point and word offsets are zero-based; ends are exclusive.
SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"

_MAX_INT = 2**31 - 1
_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_spans() -> Column:
    return array().cast(SPANS_SCHEMA)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or have no word between them.

    With starts and ends sorted separately, a gap occurs exactly where a start exceeds the previous end.
    """

    def sort_field(field: str) -> Column:
        return sort_array(spans[field])

    bounds = arrays_zip(
        *[
            array_append(sort_field(field), _MAX_INT).alias(field)
            for field in ("start", "first_word")
        ],
        *[
            array_prepend(sort_field(field), -1).alias(field)
            for field in ("end", "end_word")
        ],
    )

    def make_span(prev_gap: Column, next_gap: Column) -> Column:
        gap_by_field = {
            "start": prev_gap,
            "end": next_gap,
            "first_word": prev_gap,
            "end_word": next_gap,
        }
        return struct(*[gap[field].alias(field) for field, gap in gap_by_field.items()])

    def gaps_to_spans(gaps: Column) -> Column:
        return zip_with(
            F.slice(gaps, 1, size(gaps) - 1),
            F.slice(gaps, 2, size(gaps) - 1),
            make_span,
        )

    return _evaluate_once(
        F.filter(bounds, lambda bound: bound["first_word"] > bound["end_word"]),
        gaps_to_spans,
    )


def count_span_words(spans: Column) -> Column:
    """Count the words in `spans`, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each range of `text` covered by `spans` with `replacement`. Spans need a `start` and an `end`."""
    length = F.length(text)
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), 0).alias("start"),
        array_append(sort_array(spans["start"]), length).alias("end"),
    )
    gaps = F.filter(gaps, lambda gap: gap["end"] >= gap["start"])

    # UTF-32 uses four bytes per code point, which allows random access. The decoder consumes one byte order mark.
    def extract_segments(utf32_text: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            code_points = substring(
                utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return decode(concat(lit(_UTF32_BOM), code_points), "UTF-32")

        return transform(gaps, decode_segment)

    replaced = array_join(
        _evaluate_once(encode(text, "UTF-32"), extract_segments), replacement
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]
