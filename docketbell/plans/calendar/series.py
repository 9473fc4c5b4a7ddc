"""Expand recurring hearing series and reconcile them with the calendar."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from docketbell.functions.columns import any_null, first_match
from docketbell.functions.dates import at_time
from docketbell.jobs import job
from docketbell.operators.joins import semi_join
from docketbell.operators.schedules import expand_schedule
from docketbell.schema import HEARING_SERIES, HEARING_VALUES
from docketbell.sources.database import Database

MINUTES_PER_DAY = 24 * 60


def series_rejection_reason() -> Column:
    """Return the first validation rule that a series fails, or null if it is valid."""
    return first_match(
        {
            "not_null": any_null(
                column for column in HEARING_SERIES.columns if column != "step_days"
            ),
            "bad_step": col("step_days") < 1,
            "bad_time": ~col("start_minutes").between(0, MINUTES_PER_DAY - 1),
            "reversed_dates": col("last_date") < col("first_date"),
        }
    )


def requested_hearings(series: DataFrame) -> DataFrame:
    """Expand each valid series into one row per requested hearing. A null `step_days` defaults to daily."""
    step = coalesce("step_days", lit(1))
    occurrences = expand_schedule(
        series.where(series_rejection_reason().isNull()),
        "first_date",
        "last_date",
        step,
    )
    hearings = occurrences.withColumn(
        "start_at", at_time("day", minute=col("start_minutes"))
    )
    return hearings.select("series_id", *HEARING_VALUES)


def unscheduled_requests(series: DataFrame, hearings: DataFrame) -> DataFrame:
    """Return the distinct requests that match no hearing on case, session, type and start time.

    Each row includes the request count and the lowest requesting series id.
    """
    scheduled = semi_join(hearings, series, ["case_id"])
    # Union and count acts as an anti-join in one shuffle, with duplicate hearings combined on the map side.
    combined = requested_hearings(series).unionByName(
        scheduled, allowMissingColumns=True
    )
    counts = combined.groupBy(*HEARING_VALUES).agg(
        F.min("series_id").alias("first_series_id"),
        count("series_id").alias("request_count"),
        count("hearing_id").alias("scheduled"),
    )
    return counts.where(col("scheduled") == 0).drop("scheduled")


@job
def missing_series_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hearings that are requested by a recurring series but not yet on the calendar."""
    database = Database(spark, data_dir)
    return unscheduled_requests(database.hearing_series, database.hearings)
