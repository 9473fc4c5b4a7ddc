"""Dry-run checks that report each load rule's effect on the incoming rows without writing anything."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, count_if, inline, lit, struct

from docketbell.functions.columns import first_match, rows_of
from docketbell.jobs import job
from docketbell.operators.joins import union_by_name
from docketbell.plans.loading import incoming
from docketbell.plans.loading.incoming import targets_any_table
from docketbell.schema import LOADABLE, STORED, TableSpec
from docketbell.sources.database import Database, Tables


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Count NOT NULL violations for each required column of the loadable tables in a single pass."""
    column_stats = [
        struct(
            lit(spec.name).alias("target_table"),
            lit(column).alias("column_name"),
            count_if(targets_any_table(spec)).alias("checked_rows"),
            count_if(targets_any_table(spec) & incoming.is_missing(spec, column)).alias(
                "violations"
            ),
        )
        for spec in LOADABLE
        for column in spec.required
    ]
    return rows.agg(array(*column_stats).alias("rules")).select(inline("rules"))


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming nulls in each required column that no default or generated key would fill."""
    return count_missing_values(Database(spark, data_dir).load_rows)


@job
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated by appending the incoming rows to the stored tables."""
    court = Database(spark, data_dir)
    return incoming.count_key_occurrences(court, court.load_rows).where(
        col("stored_rows") + col("incoming_rows") > 1
    )


@job
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that duplicate a case number or a case-party link."""
    court = Database(spark, data_dir)
    return incoming.find_unique_violations(
        court, court.load_rows, "row_id", "target_table"
    )


def find_missing_parents(court: Tables, rows: DataFrame) -> DataFrame:
    """Count orphaned stored and incoming rows per foreign key column and missing parent key.

    Any incoming row can be a parent. Each table is scanned once, and keys are matched in a single aggregation.
    """

    def explode_stored_keys(spec: TableSpec) -> DataFrame:
        primary_key = {spec.key: spec.name} if spec in incoming.PARENT_TABLES else {}
        key_entries = (
            {
                "target_table": spec.name,
                "parent_table": table,
                "parent_key": col(column),
                "stored": True,
            }
            for column, table in {**primary_key, **spec.parents}.items()
        )
        return court[spec.name].select(rows_of(key_entries))

    def count_references(spec: TableSpec) -> Column:
        column = first_match(
            {
                name: col("parent_table") == parent
                for name, parent in spec.parents.items()
            }
        )
        return struct(
            lit(spec.name).alias("child_table"),
            column.alias("column_name"),
            col("parent_key").alias("missing_key"),
            count_if(targets_any_table(spec) & col("stored")).alias("stored_rows"),
            count_if(targets_any_table(spec) & ~col("stored")).alias("incoming_rows"),
        )

    incoming_keys = incoming.explode_keys(rows, "target_table").select(
        "target_table", *incoming.PARENT_KEY
    )
    incoming_keys = incoming_keys.where(
        col("parent_table").isin([spec.name for spec in incoming.PARENT_TABLES])
    )
    stored_keys = [
        explode_stored_keys(spec)
        for spec in STORED
        if spec.parents or spec in incoming.PARENT_TABLES
    ]
    keys = (
        union_by_name([*stored_keys, incoming_keys.withColumn("stored", lit(False))])
        .groupBy(*incoming.PARENT_KEY)
        .agg(
            bool_or(col("target_table") == col("parent_table")).alias("exists"),
            array(*[count_references(spec) for spec in LOADABLE if spec.parents]).alias(
                "references"
            ),
        )
    )
    orphan_counts = keys.where(~col("exists")).select(inline("references"))
    return orphan_counts.where(col("stored_rows") + col("incoming_rows") > 0)


@job
def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored or incoming foreign keys whose parent row is in neither the stored tables nor the load."""
    court = Database(spark, data_dir)
    return find_missing_parents(court, court.load_rows)


def report_defaults(rows: DataFrame) -> DataFrame:
    """Return `final_value` and a `defaulted` flag for each incoming row and each of its columns that has a default."""

    def report_column(spec: TableSpec, column: str) -> DataFrame:
        filled = incoming.fill_defaults(
            rows.where(targets_any_table(spec)).withColumn(
                "defaulted", incoming.is_omitted(column)
            )
        )
        final_value = col(column).alias("final_value")
        return filled.select(
            "row_id", lit(column).alias("column_name"), final_value, "defaulted"
        )

    return union_by_name(
        report_column(spec, column) for spec in LOADABLE for column in spec.defaults
    )


@job
def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final value of each column with a default. Omitted values are filled; explicit nulls are kept."""
    return report_defaults(Database(spark, data_dir).load_rows)


@job
def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming row's key, generating omitted keys sequentially after the table's high-water mark."""
    court = Database(spark, data_dir)
    keyed = incoming.assign_omitted_keys(
        incoming.stored_keys(court), court.load_rows.where(targets_any_table(*LOADABLE))
    )
    return keyed.select("row_id", "target_table", "key_value", "assigned", "high_water")
