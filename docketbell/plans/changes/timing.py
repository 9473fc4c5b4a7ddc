"""Convert change timestamps to the court's time zone and flag short-notice changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketbell.functions.dates import court_time, date_of, day_start, shift_days
from docketbell.jobs import job
from docketbell.settings import LEAD_DAYS
from docketbell.sources.database import Database


def flag_short_notice(changes: DataFrame) -> DataFrame:
    """Flag a change as `short_notice` if its hearing starts before the reminder window for the change's local date."""
    local_changes = changes.select(
        "change_id", court_time("changed_at").alias("court_time"), "start_at"
    ).distinct()
    local_date = date_of("court_time")
    window_start = day_start(shift_days(local_date, LEAD_DAYS))
    return local_changes.select(
        "change_id",
        "court_time",
        local_date.alias("court_date"),
        window_start.alias("window_start"),
        day_start(shift_days(local_date, LEAD_DAYS + 1)).alias("window_end"),
        (col("start_at") < window_start).alias("short_notice"),
    )


@job
def court_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's court-local date and reminder window, flagging changes made too late for a reminder."""
    return flag_short_notice(Database(spark, data_dir).hearing_changes)
