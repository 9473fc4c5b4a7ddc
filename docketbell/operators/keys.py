"""Sequential surrogate keys for new rows, replacing a database's identity columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from docketbell.operators.joins import union_by_name
from docketbell.operators.ordering import number_rows


def key_high_water_mark(key: str, *tables: DataFrame) -> Column:
    """Return the maximum `key` across the tables, or 0 if there is none, as a scalar subquery."""
    return (
        union_by_name(table.select(key) for table in tables)
        .agg(zeroifnull(F.max(key)))
        .scalar()
    )


def assign_keys(
    df: DataFrame,
    key: str,
    needs_key: Column,
    high_water_mark: Column,
    order: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive keys after `high_water_mark`, in `order`, to the rows matching `needs_key`.

    Other rows keep their keys. With `group_by`, each group is numbered independently. The result does not depend on
    the input partitioning.
    """
    needs_key = needs_key.eqNullSafe(True)
    numbered = number_rows(df.where(needs_key), group_by, order, "_position")
    keyed = numbered.withColumn(key, high_water_mark + col("_position")).drop(
        "_position"
    )
    return keyed.unionByName(df.where(~needs_key), allowMissingColumns=True)
