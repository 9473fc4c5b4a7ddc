"""Expansion of date ranges into one row per date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
)

from docketbell.functions.columns import ColumnOrName
from docketbell.functions.dates import shift_days

_DATES_PER_CHUNK = 1000


def expand_schedule(
    df: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    step_days: Column | int = 1,
    output_col: str = "day",
) -> DataFrame:
    """Explode each row into one row every `step_days` days from `start` to `end`, inclusive.

    Null or reversed bounds and steps below 1 produce no rows. Schedules are first split into chunks and
    repartitioned, so a very long one is not expanded by a single task.
    """
    step = lit(step_days)
    span_days = datediff(end, start)
    last_index = floor(try_divide(span_days, step))
    chunks = df.where((span_days >= 0) & (step >= 1)).withColumn(
        "_from", explode(sequence(lit(0), last_index, lit(_DATES_PER_CHUNK)))
    )
    date_indices = sequence(
        "_from", least(col("_from") + _DATES_PER_CHUNK - 1, last_index)
    )
    expanded = chunks.repartition(*chunks.columns).withColumn(
        "_turn", explode(date_indices)
    )
    return expanded.withColumn(output_col, shift_days(start, col("_turn") * step)).drop(
        "_from", "_turn"
    )
