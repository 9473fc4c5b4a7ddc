"""SMS delivery metrics and failure reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, isnull, when

from docketbell.functions.columns import first_match
from docketbell.functions.dates import SECOND, court_date, micros_between
from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.operators.quantiles import exact_percentiles
from docketbell.plans.messaging.events import STATUSES, first_event_time, is_event_kind
from docketbell.plans.reminders.pairing import hearings_due
from docketbell.settings import EXTRACT_DATE
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage


def summarize_deliveries(events: DataFrame) -> DataFrame:
    """Aggregate message outcomes and delivery latency by the court-local date of each message's first event.

    Latency is measured from that event to the message's first delivery.
    """
    started_at = F.min("occurred_at")
    delivered_at = first_event_time("delivered")
    outcomes = stage(
        events.where(is_event_kind(*STATUSES))
        .groupBy("message_id")
        .agg(
            court_date(started_at).alias("send_date"),
            (micros_between(started_at, delivered_at) / SECOND).alias("delay"),
            (bool_or(is_event_kind("failed")) & delivered_at.isNull()).alias("failed"),
        )
        .groupBy("send_date", "delay")
        .agg(count("*").alias("count"), count_if("failed").alias("failures"))
    )
    delivered_count = F.sum(when(col("delay").isNotNull(), col("count")).otherwise(0))
    daily_counts = outcomes.groupBy("send_date").agg(
        F.sum("count").alias("message_count"),
        delivered_count.alias("delivered_count"),
        F.sum("failures").alias("failed_count"),
        (F.sum("count") - delivered_count - F.sum("failures")).alias("open_count"),
    )
    latencies = exact_percentiles(
        outcomes, ["send_date"], "delay", {"median_seconds": 50, "p95_seconds": 95}
    )
    return daily_counts.join(latencies, "send_date", "left")


@job
def daily_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered, failed and pending message counts and delivery latency per court-local date."""
    return summarize_deliveries(Database(spark, data_dir).message_events)


def find_failing_numbers(events: DataFrame, min_failures: int) -> DataFrame:
    """Return numbers with at least `min_failures` failed, undelivered messages since their last delivery, if any."""
    outcomes = stage(
        events.where(is_event_kind("failed", "delivered"))
        .groupBy("e164", "message_id")
        .agg(
            first_event_time("delivered").alias("delivered_at"),
            first_event_time("failed").alias("failed_at"),
        )
    )
    last_delivery = outcomes.groupBy("e164").agg(
        F.max("delivered_at").alias("last_delivered_at")
    )
    failures = join_groups(
        outcomes.where(isnull("delivered_at")), last_delivery, ["e164"]
    )
    return (
        failures.where(
            isnull("last_delivered_at") | (col("failed_at") > col("last_delivered_at"))
        )
        .groupBy("e164", "last_delivered_at")
        .agg(
            count("*").alias("failure_count"),
            F.max("failed_at").alias("last_failed_at"),
        )
        .where(col("failure_count") >= min_failures)
    )


@job
def failing_numbers(
    spark: SparkSession, data_dir: str, *, min_failures: int = 2
) -> DataFrame:
    """List phone numbers with repeated failures since their last delivery, for clerks to replace."""
    return find_failing_numbers(Database(spark, data_dir).message_events, min_failures)


def find_unreminded_hearings(court: Tables, as_of: date, days: int) -> DataFrame:
    """Return upcoming hearings with no delivered reminder.

    The `reason` is `never_queued` if there are no messages, `no_result` if any is pending, and otherwise `all_failed`.
    """
    delivery_status = (
        court.message_events.where(is_event_kind("queued", "failed", "delivered"))
        .groupBy("message_id")
        .agg(
            F.min(when(is_event_kind("queued"), col("hearing_id"))).alias("hearing_id"),
            bool_or(is_event_kind("delivered")).alias("delivered"),
            bool_and(is_event_kind("queued")).alias("open"),
        )
        .groupBy("hearing_id")
        .agg(
            count("*").alias("text_count"),
            *[bool_or(flag).alias(flag) for flag in ("delivered", "open")]
        )
    )
    reason = first_match(
        {
            "never_queued": isnull("open"),
            "no_result": col("open"),
            "all_failed": ~col("open"),
        }
    )
    upcoming = hearings_due(court.calendar, as_of, range(1, days + 1)).join(
        delivery_status, "hearing_id", "left"
    )
    undelivered = upcoming.where(~col("delivered").eqNullSafe(True)).fillna(
        {"text_count": 0}
    )
    return undelivered.select(
        "hearing_id", "case_id", "start_at", "text_count", reason.alias("reason")
    )


@job
def hearings_to_call(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE, days: int = 3
) -> DataFrame:
    """List upcoming hearings with no confirmed SMS delivery, so that a clerk can call instead."""
    return find_unreminded_hearings(Database(spark, data_dir), as_of, days)
