"""Constraint checks, defaults and key generation for a feed whose rows target different tables.

Each row specifies its `target_table`, and only that table's columns apply. A column is omitted if it is null and listed
in `omitted_columns`; any other null is explicit.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from docketbell.functions.columns import any_of, first_match, rows_of
from docketbell.operators.joins import join_groups, union_by_name
from docketbell.operators.keys import assign_keys
from docketbell.schema import LOADABLE, TABLES, TableSpec
from docketbell.sources.database import Tables

TABLE_KEY = ["target_table", "key_value"]
PARENT_KEY = ["parent_table", "parent_key"]
PARENT_TABLES = tuple(
    TABLES[name]
    for name in dict.fromkeys(
        name for spec in LOADABLE for name in spec.parents.values()
    )
)


def targets_any_table(*specs: TableSpec) -> Column:
    return col("target_table").isin([spec.name for spec in specs])


def per_table(build_expr: Callable[[TableSpec], Column]) -> Column:
    """Return the expression built for the row's target table, or null if that table is not loadable."""
    return coalesce(
        *[when(targets_any_table(spec), build_expr(spec)) for spec in LOADABLE]
    )


def is_omitted(column: str) -> Column:
    return isnull(column) & array_contains("omitted_columns", column).eqNullSafe(True)


def is_missing(spec: TableSpec, column: str) -> Column:
    """Check whether a required column is null and will not be filled by a default or generated key."""
    fillable = column == spec.key or column in spec.defaults
    return isnull(column) & ~is_omitted(column) if fillable else isnull(column)


def row_rejection_reason() -> Column:
    """Return the rejection reason from row-level validation, or null if the row passes."""
    incomplete = per_table(
        lambda spec: any_of(is_missing(spec, column) for column in spec.required)
    )
    return first_match(
        {"unknown_table": ~targets_any_table(*LOADABLE), "not_null": incomplete}
    )


def with_key_value(rows: DataFrame) -> DataFrame:
    """Add `key_value`, the primary key that each row supplies for its target table."""
    return rows.withColumn("key_value", per_table(lambda spec: col(spec.key)))


def supplied_keys(rows: DataFrame) -> DataFrame:
    """Return the rows that supply a primary key, adding it as `key_value`."""
    return with_key_value(rows).dropna(subset=["key_value"])


def fill_defaults(rows: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Fill omitted columns with defaults where `condition` holds. Explicit nulls are left for validation to catch."""
    return rows.withColumns(
        {
            column: when(
                targets_any_table(spec) & is_omitted(column) & condition, default
            ).otherwise(col(column))
            for spec in LOADABLE
            for column, default in spec.defaults.items()
        }
    )


def stored_keys(court: Tables, specs: Iterable[TableSpec] = LOADABLE) -> DataFrame:
    """Return every stored primary key of the given tables, as `target_table` and `key_value`."""
    return union_by_name(
        court.keys_of(spec.name, "key_value").select(
            lit(spec.name).alias("target_table"), "*"
        )
        for spec in specs
    )


def assign_omitted_keys(
    existing_keys: DataFrame, rows: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Add `key_value`, generating omitted keys in `row_id` order after the table's `high_water` mark.

    The high-water mark is the maximum of `existing_keys` and all supplied keys, so generated keys cannot collide.
    """
    keys = existing_keys.unionByName(supplied_keys(rows).select(*TABLE_KEY))
    max_key_by_table = dict(keys.groupBy("target_table").max("key_value").collect())
    annotated = with_key_value(rows).withColumns(
        {
            "high_water": per_table(
                lambda spec: lit(max_key_by_table.get(spec.name, 0)).cast("bigint")
            ),
            "assigned": per_table(lambda spec: is_omitted(spec.key)) & condition,
        }
    )
    return assign_keys(
        annotated,
        "key_value",
        col("assigned"),
        col("high_water"),
        ["row_id"],
        ["target_table"],
    )


def count_key_occurrences(court: Tables, rows: DataFrame) -> DataFrame:
    """Return the `stored_rows` and `incoming_rows` counts and the `first_row_id` for each supplied key."""
    key_counts = (
        supplied_keys(rows)
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("incoming_rows"), F.min("row_id").alias("first_row_id"))
    )
    # Semi-join on the incoming keys so that a small load can scan the stored keys without shuffling them.
    existing = (
        stored_keys(court)
        .join(key_counts, TABLE_KEY, "left_semi")
        .withColumn("stored_rows", lit(1).cast("bigint"))
    )
    key_counts = key_counts.join(existing, TABLE_KEY, "left").fillna({"stored_rows": 0})
    return key_counts.select(*TABLE_KEY, "stored_rows", "incoming_rows", "first_row_id")


def find_unique_violations(
    court: Tables, rows: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return `keep_columns` for rows whose unique key is already stored (`stored_key`) or seen (`first_row_id`)."""

    def find_duplicates(spec: TableSpec) -> DataFrame:
        unique_columns = list(spec.unique)
        candidates = rows.where(targets_any_table(spec)).dropna(subset=unique_columns)
        first_rows = candidates.groupBy(*unique_columns).agg(
            F.min("row_id").alias("first_row_id")
        )
        stored_matches = court[spec.name].join(first_rows, unique_columns, "left_semi")
        existing = stored_matches.groupBy(*unique_columns).agg(
            F.min(spec.key).alias("stored_key")
        )
        joined = join_groups(
            candidates,
            first_rows.join(existing, unique_columns, "left"),
            unique_columns,
        )
        duplicates = joined.where(
            col("stored_key").isNotNull() | (col("row_id") > col("first_row_id"))
        )
        return duplicates.select(*keep_columns, "stored_key", "first_row_id")

    return union_by_name(find_duplicates(spec) for spec in LOADABLE if spec.unique)


def explode_keys(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to one row per non-null primary or foreign key in a single pass, retaining `keep_columns`.

    Each key is returned as `parent_table` and `parent_key`. `supplied` is true only for the row's own primary key.
    """
    key_entries = (
        {
            "parent_table": table,
            "parent_key": when(targets_any_table(spec), col(column)),
            "supplied": column == spec.key,
        }
        for spec in LOADABLE
        for column, table in {spec.key: spec.name, **spec.parents}.items()
    )
    return rows.select(*keep_columns, rows_of(key_entries)).dropna(
        subset=["parent_key"]
    )
