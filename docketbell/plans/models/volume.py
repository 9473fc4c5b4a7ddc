"""Forecast hearing volume per courtroom."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, floor, lit, when

from docketbell.jobs import job
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage

# Four weeks before the extract date, so the forecast can be backtested against actuals.
FORECAST_START = date(2024, 2, 6)

# Exponential decay factor applied to a week's weight for each week of age.
WEEKLY_DECAY = 0.7
# Prior strength: at this many hearings, a room's weekday distribution has the same weight as the court-wide one.
PATTERN_PRIOR = 3.0


def forecast_rooms(court: Tables, start_date: date, days: int) -> DataFrame:
    """Forecast daily hearings as each room's exponentially weighted weekly average times its smoothed weekday share."""
    age_weeks = floor((datediff(lit(start_date), "hearing_date") - 1) / 7)
    history = stage(
        court.calendar.where(col("hearing_date") < start_date)
        .groupBy("session_id", "hearing_date")
        .count()
        .join(court.sessions, "session_id")
        .groupBy(
            "room_code",
            F.weekday("hearing_date").alias("weekday"),
            age_weeks.alias("age_weeks"),
        )
        .agg(F.sum("count").alias("count"))
    )
    weighted_count = col("count") * F.pow(lit(WEEKLY_DECAY), "age_weeks")
    by_weekday = array(
        *[
            F.sum(when(col("weekday") == day, col("count")).otherwise(0))
            for day in range(7)
        ]
    )
    # Sum of the weights of all weeks since the room's first hearing, including weeks with no hearings.
    total_weight = (1 - F.pow(lit(WEEKLY_DECAY), F.max("age_weeks") + 1)) / (
        1 - WEEKLY_DECAY
    )
    room_stats = history.groupBy("room_code").agg(
        (F.sum(weighted_count) / total_weight).alias("level"),
        by_weekday.alias("by_weekday"),
        F.sum("count").alias("total"),
    )

    weekday = F.weekday("hearing_date")
    court_share = (
        history.agg(by_weekday).scalar()[weekday] / history.agg(F.sum("count")).scalar()
    )
    smoothed_share = (col("by_weekday")[weekday] + PATTERN_PRIOR * court_share) / (
        col("total") + PATTERN_PRIOR
    )
    horizon = explode(lit([start_date + timedelta(day) for day in range(days)]))
    expected = (col("level") * smoothed_share).alias("expected_hearings")
    return room_stats.withColumn("hearing_date", horizon).select(
        "room_code", "hearing_date", expected
    )


@job
def forecast_hearing_volume(
    spark: SparkSession, data_dir: str, *, as_of: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast hearings per room for `days` days from `as_of`, using only earlier data, for capacity planning."""
    return forecast_rooms(Database(spark, data_dir), as_of, days)
