"""Build the court database from an extract, partition its calendar, and shift its dates to a new anchor."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from docketbell.functions.dates import court_today, shift_days, shift_time
from docketbell.jobs import job
from docketbell.operators.constraints import find_constraint_violations
from docketbell.operators.joins import join_groups, union_by_name
from docketbell.schema import LOAD_TIERS, STORED, TableSpec
from docketbell.settings import EXTRACT_DATE
from docketbell.sources import storage
from docketbell.sources.catalog import register_tables
from docketbell.sources.database import Database, Tables
from docketbell.sources.formats import publish, read_published

# Exactly 34 weeks after the extract, so that weekdays are preserved and upcoming hearings span a DST transition.
AUTUMN_ANCHOR_DATE = date(2024, 10, 29)


def is_ready(database: Database) -> bool:
    """Return whether all stored tables are fully loaded."""
    return all(database.has(spec.name) for spec in STORED)


def build_database(
    extract: Tables, database: Database, namespace: str | None = None
) -> DataFrame:
    """Load missing tables in dependency order, register the tables in the catalog, and return a summary of each.

    Rows that violate a constraint are quarantined per table, and the rejection cascades to rows that reference them.
    """
    spark = database.spark

    def get_quarantine_path(spec: TableSpec) -> str:
        return database.quarantine(f"extract/{spec.name}")

    def load_table(spec: TableSpec) -> None:
        rows = extract[spec.name]
        violations = storage.stage(
            find_constraint_violations(rows, spec, parents=database)
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate the joins.
        violations = violations.limit(0) if violations.isEmpty() else violations
        publish(
            join_groups(rows, violations, spec.primary_key), get_quarantine_path(spec)
        )
        database.replace(
            spec.name, join_groups(rows, violations, spec.primary_key, "left_anti")
        )

    def build_count_rows(spec: TableSpec) -> DataFrame:
        """Return a counter row per loaded or rejected row, plus a placeholder so that empty tables are reported."""
        name = lit(spec.name)
        null_key = lit(None).cast("bigint")
        loaded = database[spec.name].select(
            name, lit(1), lit(0), col(spec.key) if spec.key else null_key
        )
        rejected = read_published(
            spark, get_quarantine_path(spec), "reason string"
        ).select(name, lit(0), lit(1), null_key)
        placeholder = spark.range(0, 1, 1, 1).select(name, lit(0), lit(0), null_key)
        return (
            loaded.union(rejected)
            .union(placeholder)
            .toDF("table_name", "loaded", "refused", "key")
        )

    with storage.scratch_scope(spark):
        for tier in LOAD_TIERS:
            storage.run_concurrently(
                spark,
                load_table,
                [spec for spec in tier if not database.has(spec.name)],
            )
    register_tables(database, namespace)
    has_key = col("table_name").isin([spec.name for spec in STORED if spec.key])
    return (
        union_by_name(map(build_count_rows, STORED))
        .groupBy("table_name")
        .agg(
            F.sum("loaded").alias("loaded_rows"),
            F.sum("refused").alias("refused_rows"),
            when(has_key, zeroifnull(F.max("key")) + 1).alias("next_key"),
        )
    )


@job
def build_court_database(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the initial load of the extract into a validated database that is ready for key generation.

    A rerun loads only incomplete tables. The namespace is derived from the directory name by default.
    """
    extract = Database(spark, data_dir)
    return build_database(extract, extract.output(out_dir), namespace)


def shift_to_anchor_date(
    court: Tables, database: Database, old_anchor: date, new_anchor: date | None = None
) -> None:
    """Overwrite the database's cases and hearings with those of `court`, shifting every date to the new anchor.

    `new_anchor` defaults to today in the court's time zone. Wall-clock times are preserved.
    """
    offset_days = ((new_anchor or court_today()) - old_anchor).days
    shifted_tables = {
        "cases": court.cases.withColumn(
            "filed_date", shift_days("filed_date", offset_days)
        ),
        "hearings": court.hearings.withColumn(
            "start_at", shift_time("start_at", days=offset_days)
        ),
    }
    for name, rows in shifted_tables.items():
        database.replace(name, rows, discard_loads=True)


@job
def reanchor_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = AUTUMN_ANCHOR_DATE,
    old_anchor: date = EXTRACT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Reload the calendar with every date shifted as if it had been loaded on `as_of`.

    Dates are always shifted from the unmodified input, so the job is idempotent. Cases and hearings loaded or edited
    in `out_dir` in the meantime are also discarded, and their feeds can be reloaded.
    """
    extract = Database(spark, data_dir)
    database = extract.output(out_dir)
    shift_to_anchor_date(extract, database, old_anchor, as_of)
    shifted = database.hearings.join(database.cases, "case_id", "left")
    return shifted.select("hearing_id", "case_id", "start_at", "filed_date")


@job
def partition_hearings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Partition hearings by day, in place of a start-time index, so that a daily run reads only its partition."""
    extract = Database(spark, data_dir)
    database = extract.output(out_dir)
    database.replace("hearings", extract.hearings)
    return database.calendar
