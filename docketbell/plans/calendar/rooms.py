"""Daily dockets and load metrics per courtroom."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, unix_date

from docketbell.jobs import job
from docketbell.operators.lookups import decode_rooms
from docketbell.operators.ordering import number_rows, number_small_groups
from docketbell.operators.partitioning import groups_fit_tasks, choose_partition_count
from docketbell.plans.reminders.pairing import enrich_hearings, join_sessions
from docketbell.sources.database import Database, Tables
from docketbell.sources.day_folders import DatePartitionedTable
from docketbell.sources.storage import resolve_output_folder

ROOM_DAY_KEY = ["room_code", "hearing_date"]
CALLING_ORDER = ["start_at", "case_number", "hearing_id"]


def docket_entries(tables: Tables) -> DataFrame:
    """Return every hearing with its `docket_position`, sorted by date, room and position.

    Each docket is numbered within one task. If any docket is too large for that, numbering is done in slices instead.
    """
    docket_key = ["hearing_date", "room_code"]
    detail_columns = [
        "start_at",
        "case_number",
        "hearing_type",
        "court_room",
        "judge_name",
    ]
    hearings = enrich_hearings(tables, tables.calendar.join(tables.cases, "case_id"))
    entries = hearings.select("hearing_id", *docket_key, *detail_columns)
    fits_in_task = groups_fit_tasks(
        join_sessions(tables.calendar, tables.sessions), docket_key, "hearing_id"
    )
    add_positions = number_small_groups if fits_in_task else number_rows
    entries = add_positions(
        entries,
        docket_key,
        CALLING_ORDER,
        "docket_position",
        choose_partition_count(tables.hearings),
    )
    return entries.select("hearing_id", *docket_key, "docket_position", *detail_columns)


@job
def daily_docket(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish each room's numbered list of hearings, partitioned by date."""
    entries = docket_entries(Database(spark, data_dir).snapshot())
    dockets = DatePartitionedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/dockets",
        "hearing_date",
        entries.schema.toDDL(),
    )
    # Equivalent to sorting by docket_position, but these keys let Spark recognize that the rows are already sorted.
    dockets.replace_all(entries, "room_code", *CALLING_ORDER)
    return dockets.read()


def measure_room_load(tables: Tables) -> DataFrame:
    """Aggregate load per room and date.

    Ties for the peak start time go to the earliest. `week_count` covers the date and the six preceding days.
    """
    start_counts = join_sessions(
        tables.calendar.groupBy("session_id", "hearing_date", "start_at").count(),
        tables.sessions,
    )
    by_room_day = join_sessions(tables.calendar, tables.sessions).groupBy(*ROOM_DAY_KEY)
    peak = F.min(struct((-col("count")).alias("negated_count"), "start_at"))
    daily_load = (
        start_counts.groupBy(*ROOM_DAY_KEY, "start_at")
        .agg(F.sum("count").alias("count"))
        .groupBy(*ROOM_DAY_KEY)
        .agg(F.sum("count").alias("hearing_count"), peak.alias("peak"))
        .join(
            by_room_day.agg(count_distinct("case_id").alias("case_count")), ROOM_DAY_KEY
        )
    )
    # With one row per room and date, each window partition is bounded by the calendar's date range.
    week_window = (
        Window.partitionBy("room_code")
        .orderBy(unix_date("hearing_date"))
        .rangeBetween(-6, 0)
    )
    return decode_rooms(
        daily_load.withColumn("week_count", F.sum("hearing_count").over(week_window)),
        tables.lookups,
    ).select(
        *ROOM_DAY_KEY,
        "court_room",
        "hearing_count",
        "case_count",
        col("peak.start_at").alias("peak_start_at"),
        (-col("peak.negated_count")).alias("peak_count"),
        "week_count",
    )


@job
def courtroom_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hearing and case counts per room, with the peak start time and a rolling seven-day total."""
    return measure_room_load(Database(spark, data_dir))
