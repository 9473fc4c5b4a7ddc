"""Exact percentiles from a histogram, without collecting a group's values into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from docketbell.operators.joins import join_groups
from docketbell.operators.ordering import OrderedGroups


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named percentiles per group, each as the smallest value whose cumulative share reaches it.

    `histogram` has one row per group and `value_col`, with its `count`. Null values are ignored.
    """
    non_null = histogram.where(col(value_col).isNotNull()).select(
        *keys, value_col, "count"
    )
    cumulative = (
        OrderedGroups.of(non_null, keys, [value_col])
        .total("at_or_below", col("count"))
        .rows()
    )
    group_sizes = non_null.groupBy(*keys).agg(F.sum("count").alias("size"))
    percentile_exprs = [
        F.min(
            when(col("at_or_below") * 100 >= col("size") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        join_groups(cumulative, group_sizes, keys).groupBy(*keys).agg(*percentile_exprs)
    )
