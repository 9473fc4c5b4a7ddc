"""Jobs that inspect the stored tables or perform small writes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketbell.jobs import job
from docketbell.operators.joins import union_by_name
from docketbell.operators.keys import key_high_water_mark
from docketbell.plans.loading import incoming
from docketbell.plans.loading.inserts import append_query
from docketbell.plans.reminders.daily import build_daily_list
from docketbell.plans.reminders.publishing import export_reminders
from docketbell.schema import PARTIES, STORED
from docketbell.settings import EXTRACT_DATE, ROOM_LOOKUP_TYPE
from docketbell.sources.catalog import register_tables
from docketbell.sources.database import Database
from docketbell.sources.storage import resolve_output_folder


@job
def stored_table(
    spark: SparkSession, data_dir: str, *, table: str = "hearings"
) -> DataFrame:
    """Read a table with its declared schema."""
    return Database(spark, data_dir)[table]


@job
def highest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's key high-water mark, above which new keys are assigned; 0 for an empty table."""
    database = Database(spark, data_dir)
    max_keys = {
        spec.name: key_high_water_mark(spec.key, database[spec.name])
        for spec in STORED
        if spec.key
    }
    return (
        spark.range(0, 1, 1, 1)
        .withColumns(max_keys)
        .unpivot([], list(max_keys), "table_name", "high_water")
    )


@job
def registered_row_counts(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Register the tables in a catalog namespace and query their row counts through it."""
    namespace = register_tables(Database(spark, data_dir), namespace)
    return union_by_name(
        spark.sql(
            f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {namespace}.{spec.name}"
        )
        for spec in STORED
    )


@job
def rooms_by_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each session's room description using the SQL lookup function."""
    namespace = register_tables(Database(spark, data_dir))
    room_expr = f"{namespace}.lookup_description(room_code, '{ROOM_LOOKUP_TYPE}')"
    return spark.sql(
        f"SELECT session_id, room_code, {room_expr} AS court_room FROM {namespace}.sessions"
    )


@job
def add_new_parties(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append incoming parties that have a name but no key in a single insert, and return the full table.

    Rows appended by a previous run are identified by `row_id` and skipped.
    """
    source = Database(spark, data_dir)
    database = source.working_copy(out_dir, [PARTIES])
    rows_without_key = source.load_rows.where(
        incoming.targets_any_table(PARTIES) & incoming.is_omitted(PARTIES.key)
    )
    new_parties = rows_without_key.select("row_id", "first_name", "last_name").dropna()
    append_query(database, PARTIES.name, new_parties, "new_parties", row_key="row_id")
    return database.parties


@job
def reminder_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a day's list as CSV only, for clerks to open in a spreadsheet."""
    return export_reminders(
        build_daily_list(Database(spark, data_dir), as_of),
        resolve_output_folder(spark, out_dir),
        as_of,
        "csv",
    )
