"""Row-level date and time calculations for reminders and recurring schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from docketbell.functions.dates import at_time, day_start, shift_days, shift_time
from docketbell.jobs import job
from docketbell.plans.calendar.series import requested_hearings, series_rejection_reason
from docketbell.settings import LEAD_DAYS
from docketbell.sources.database import Database


@job
def reminder_dates(
    spark: SparkSession, data_dir: str, *, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return each hearing with its reminder run date."""
    as_of = shift_days("hearing_date", -lead_days).alias("as_of")
    return Database(spark, data_dir).calendar.select(
        "hearing_id", "hearing_date", as_of
    )


@job
def listing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hearing with its daily list's midnight-to-midnight window (start inclusive, end exclusive)."""
    bounds = {
        "window_start": day_start("hearing_date"),
        "window_end": day_start(shift_days("hearing_date", 1)),
    }
    return (
        Database(spark, data_dir)
        .calendar.withColumns(bounds)
        .select("hearing_id", "start_at", *bounds)
    )


@job
def check_in_times(
    spark: SparkSession, data_dir: str, *, minutes_early: int = 30
) -> DataFrame:
    """Return each hearing with its wall-clock check-in time."""
    check_in_at = shift_time("start_at", minutes=-minutes_early).alias("check_in_at")
    return Database(spark, data_dir).hearings.select(
        "hearing_id", "start_at", check_in_at
    )


@job
def series_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring schedule with its first hearing's start time, or its rejection reason."""
    first_start = when(
        series_rejection_reason().isNull(),
        at_time("first_date", minute=col("start_minutes")),
    )
    series = Database(spark, data_dir).hearing_series
    return series.select(
        "series_id",
        first_start.alias("first_start_at"),
        series_rejection_reason().alias("reason"),
    )


@job
def series_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand recurring schedules into one row per requested hearing."""
    return requested_hearings(Database(spark, data_dir).hearing_series)
