"""Integrity constraints that a relational database enforces on write but Parquet does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
)

from docketbell.functions.columns import any_null, first_match, rows_of
from docketbell.operators.joins import join_groups
from docketbell.schema import TableSpec
from docketbell.sources.database import Tables

# In priority order, which decides the reason reported when a row has several violations.
VIOLATION_REASONS = (
    "unknown_table",
    "not_null",
    "primary_key",
    "unique",
    "foreign_key",
)


class ConstraintError(ValueError):
    """Raised when rows about to be written violate their table's constraints."""


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single pass, returning one row per `column_name` with its number of `violations`."""
    counts = df.agg(*[count_if(isnull(column)).alias(column) for column in columns])
    return counts.select(
        rows_of(
            {"column_name": column, "violations": col(column)} for column in columns
        )
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate values with their `count`. As in SQL, values containing a null are never duplicates."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .count()
        .where(col("count") > 1)
    )


def flag_orphans(
    df: DataFrame, spec: TableSpec, parents: Tables, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true when any foreign key has no match in its stored parent table."""
    flagged = df.withColumn(flag_col, lit(False))
    for column, parent in spec.parents.items():
        joined = flagged.join(
            parents.keys_of(parent, column).withColumn("_found", lit(True)),
            column,
            "left",
        )
        flagged = joined.withColumn(flag_col, col(flag_col) | isnull("_found")).drop(
            "_found"
        )
    return flagged.select(*df.columns, flag_col)


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Select and cast columns to match the table schema, followed by any `extra_cols`.

    Missing columns are filled with their default or null; explicit nulls are preserved.
    """
    input_cols = {column.lower() for column in df.columns}
    if unknown := input_cols.difference(spec.columns, map(str.lower, extra_cols)):
        raise ValueError(f"{spec.name} has no column {', '.join(sorted(unknown))}.")
    values = {
        name: col(name) if name in input_cols else lit(spec.defaults.get(name))
        for name in spec.columns
    }
    return df.select(
        *[value.cast(spec.columns[name]).alias(name) for name, value in values.items()],
        *extra_cols,
    )


def highest_priority_violations(
    violations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the highest-priority violation `reason` for each combination of `keys`."""
    priority = array_position(lit(list(VIOLATION_REASONS)), col("reason"))
    return violations.groupBy(*keys).agg(
        lit(list(VIOLATION_REASONS))[F.min(priority) - 1].alias("reason")
    )


def find_constraint_violations(
    df: DataFrame, spec: TableSpec, parents: Tables | None = None
) -> DataFrame:
    """Return the primary key and `reason` of each row that violates a table constraint.

    All rows sharing a primary key are invalid. Of the rows sharing a unique value, all but the one with the lowest
    key are invalid. Foreign keys are checked if `parents` is given. All of a row's violations are flagged in one
    chain of transformations.
    """
    rules = {"not_null": bool_or("_incomplete"), "primary_key": count("*") > 1}
    flagged = df.withColumn("_incomplete", any_null(spec.required))
    if spec.unique:
        grouped = df.dropna(subset=list(spec.unique)).groupBy(*spec.unique)
        value_counts = grouped.agg(
            F.min(spec.key).alias("_owner"), count("*").alias("_holders")
        )
        flagged = join_groups(
            flagged, value_counts.where(col("_holders") > 1), spec.unique, "left"
        )
        rules["unique"] = bool_or(col(spec.key) != col("_owner"))
    if parents is not None:
        flagged = flag_orphans(flagged, spec, parents, "_orphaned")
        rules["foreign_key"] = bool_or("_orphaned")
    return (
        flagged.groupBy(*spec.primary_key)
        .agg(first_match(rules).alias("reason"))
        .dropna(subset=["reason"])
    )


def require_valid(
    df: DataFrame, spec: TableSpec, parents: Tables | None = None
) -> None:
    """Raise `ConstraintError` with violation counts by reason if any row violates the table's constraints."""
    if counts := dict(
        find_constraint_violations(df, spec, parents)
        .groupBy("reason")
        .count()
        .collect()
    ):
        raise ConstraintError(f"Rows of {spec.name} break its rules: {counts}")
