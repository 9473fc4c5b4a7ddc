"""DataFrame join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from docketbell.functions.columns import all_of


def join_groups(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a DataFrame aggregated by `keys`, matching null keys as `groupBy` does.

    A plain join would reuse the aggregate's partitioning, where Spark cannot split a skewed key. The null-safe
    condition forces a separate shuffle on each side, which adaptive query execution can split.
    """
    renamed = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in renamed.items()
    )
    return df.join(aggregated.withColumnsRenamed(renamed), join_condition, how).drop(
        *renamed.values()
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, so neither side is broadcast through the driver.

    Spark estimates size from compressed files and ignores the rows added by `explode`, so it can mistake millions
    of rows for a small table.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` occur in `other`, which may contain any number of duplicates."""
    return join_groups(df, other.select(*keys).distinct(), keys, "left_semi")


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column that is true when a row's `keys` occur in `other`. `df` must be unique on `keys`."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return df.join(other_keys, list(keys), "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
