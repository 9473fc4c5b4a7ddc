"""Case-level hearing metrics: next hearing, timeline, consecutive-day runs and time to first hearing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from docketbell.functions.dates import date_of, month_start
from docketbell.jobs import job
from docketbell.operators.ordering import OrderedGroups
from docketbell.operators.partitioning import groups_fit_tasks, choose_partition_count
from docketbell.operators.quantiles import exact_percentiles
from docketbell.settings import EXTRACT_DATE, LEAD_DAYS
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage


def next_hearings(tables: Tables, as_of: date) -> DataFrame:
    """Return each case's next hearing on or after `as_of`, breaking start time ties by lowest hearing id."""
    is_upcoming = col("hearing_date") >= as_of
    per_case = tables.calendar.groupBy("case_id").agg(
        F.min(when(is_upcoming, struct("start_at", "hearing_id"))).alias("next"),
        F.max(when(~is_upcoming, col("start_at"))).alias("last_start_at"),
        count_if(is_upcoming).alias("upcoming_count"),
    )
    return tables.cases.join(per_case, "case_id", "left").select(
        "case_id",
        col("next.hearing_id").alias("next_hearing_id"),
        col("next.start_at").alias("next_start_at"),
        datediff(date_of("next.start_at"), lit(as_of)).alias("days_until"),
        "last_start_at",
        zeroifnull("upcoming_count").alias("upcoming_count"),
    )


@job
def next_hearing_per_case(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return every case with its next hearing, latest past start time and upcoming hearing count."""
    return next_hearings(Database(spark, data_dir), as_of)


def sequence_hearings(hearings: DataFrame) -> DataFrame:
    """Number each case's hearings by start time and id, and compute the calendar days since the previous hearing."""
    sequenced = (
        OrderedGroups.of(hearings, ["case_id"], ["start_at", "hearing_id"])
        .total("sequence_number", lit(1))
        .previous("before", struct("hearing_id", "hearing_type_id", "start_at"))
        .rows()
    )
    gap_days = datediff(date_of("start_at"), date_of("before.start_at"))
    return sequenced.select(
        "hearing_id",
        "case_id",
        "sequence_number",
        col("before.hearing_id").alias("previous_hearing_id"),
        col("before.hearing_type_id").alias("previous_type_id"),
        gap_days.alias("gap_days"),
        gap_days.between(1, LEAD_DAYS - 1).eqNullSafe(True).alias("follows_closely"),
    )


@job
def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each case's hearings, flagging those too close to the previous one for a seven-day reminder."""
    return sequence_hearings(Database(spark, data_dir).hearings)


def find_daily_runs(calendar: DataFrame, min_days: int) -> DataFrame:
    """Return each case's runs of at least `min_days` consecutive hearing dates. Weekend gaps also end a run."""
    num_partitions = choose_partition_count(calendar)
    case_day_key = ["case_id", "hearing_date"]
    # If a case is too large for one task, skip the repartition and rely on map-side partial aggregation.
    if groups_fit_tasks(calendar, ["case_id"], "hearing_id"):
        calendar = calendar.repartition(num_partitions, *case_day_key)
    # With one row per case and date, each window partition is bounded by the calendar's date range.
    daily_counts = (
        calendar.groupBy(*case_day_key).count().repartition(num_partitions, "case_id")
    )
    run_id = unix_date("hearing_date") - row_number().over(
        Window.partitionBy("case_id").orderBy("hearing_date")
    )
    runs = (
        daily_counts.withColumn("run", run_id)
        .groupBy("case_id", "run")
        .agg(
            F.min("hearing_date").alias("first_date"),
            F.max("hearing_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("count").alias("hearing_count"),
        )
    )
    return runs.where(col("day_count") >= min_days).drop("run")


@job
def daily_hearing_runs(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive hearing days per case, during which the defendant would be texted daily."""
    return find_daily_runs(Database(spark, data_dir).calendar, min_days)


def summarize_waits(tables: Tables) -> DataFrame:
    """Aggregate the days from filing to first hearing, with exact percentiles. Wait times may be negative."""
    keys = ["case_type", "filed_month"]
    first_hearings = tables.calendar.groupBy("case_id").agg(
        F.min("hearing_date").alias("heard_on")
    )
    wait_counts = stage(
        tables.cases.dropna(subset=["filed_date"])
        .join(first_hearings, "case_id", "left")
        .withColumns(
            {
                "filed_month": month_start("filed_date"),
                "wait": datediff("heard_on", "filed_date"),
            }
        )
        .groupBy(*keys, "wait")
        .count()
    )
    wait_days = col("wait")
    case_count = col("count")
    heard_count = F.sum(when(wait_days.isNotNull(), case_count).otherwise(0))
    totals = wait_counts.groupBy(*keys).agg(
        F.sum(case_count).alias("case_count"),
        heard_count.alias("heard_count"),
        F.sum(when(wait_days < LEAD_DAYS, case_count).otherwise(0)).alias(
            "too_soon_count"
        ),
        try_divide(F.sum(wait_days * case_count), heard_count).alias("mean_days"),
    )
    return totals.join(
        exact_percentiles(
            wait_counts, keys, "wait", {"median_days": 50, "p90_days": 90}
        ),
        keys,
        "left",
    )


@job
def days_to_first_hearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to first hearing by case type and filing month, counting cases heard too soon for a reminder."""
    return summarize_waits(Database(spark, data_dir))
