"""Prepare reminder messages for the outbound queue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    format_string,
    left,
    lit,
    sha2,
    substring_index,
    trim,
)

from docketbell.functions.dates import court_date, run_date, shift_days
from docketbell.jobs import job
from docketbell.operators.joins import join_groups, semi_join
from docketbell.plans.messaging.events import is_event_kind, get_latest_opt_out_status
from docketbell.plans.reminders.pairing import hearings_due
from docketbell.plans.reminders.recipients import (
    get_textable_numbers,
    join_recipient_numbers,
    recipients,
)
from docketbell.settings import EXTRACT_DATE, LEAD_DAYS
from docketbell.sources.batches import BatchLog
from docketbell.sources.database import DAY_COLUMN, Database, Tables
from docketbell.sources.storage import resolve_output_folder, stage

MESSAGE_TEMPLATE = "Court reminder: case %s has a hearing on %s at %s. Reply YES to confirm or STOP to end these texts."


def compose_messages(court: Tables, as_of: date) -> DataFrame:
    """Build one message per case, start time and phone number, keyed by their hash. Skip opted-out numbers."""
    due = hearings_due(court.calendar, as_of).select("case_id", "start_at").distinct()
    opted_out = get_latest_opt_out_status(court.message_events).where("opted_out")
    eligible = join_groups(
        join_recipient_numbers(court, due), opted_out, ["e164"], "left_anti"
    )
    # Cast to string because formatting functions would apply the session time zone.
    start_str = col("start_at").cast("string")
    day = substring_index(start_str, " ", 1)
    time = left(substring_index(start_str, " ", -1), lit(5))
    return eligible.select(
        "case_id",
        "start_at",
        "e164",
        lit(as_of).alias("as_of"),
        sha2(concat_ws("|", "case_id", start_str, "e164"), 256).alias("message_key"),
        format_string(MESSAGE_TEMPLATE, trim("case_number"), day, time).alias(
            "message_text"
        ),
    )


@job
def reminder_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Append the run date's messages to its outbox, skipping existing keys, and return that outbox."""
    messages = compose_messages(Database(spark, data_dir), as_of)
    outbox = BatchLog(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/outbox/{as_of}",
        messages.schema.toDDL(),
    )
    outbox.append(messages.join(outbox.read(), "message_key", "left_anti"))
    return outbox.read()


def find_unqueued_reminders(court: Tables, as_of: date) -> DataFrame:
    """Return each due hearing and phone number pair with no `queued` event, along with its `days_overdue`."""
    expected = join_recipient_numbers(
        court, hearings_due(court.calendar, as_of, range(1, LEAD_DAYS + 1))
    )
    queued = (
        court.message_events.where(is_event_kind("queued"))
        .select("hearing_id", "e164")
        .distinct()
    )
    days_overdue = datediff(lit(as_of), run_date("start_at")).alias("days_overdue")
    return expected.join(queued, queued.columns, "left_anti").select(
        *queued.columns, "case_id", "start_at", days_overdue
    )


@job
def catch_up_reminders(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List the coming week's due or overdue reminders that were never queued, to backfill a missed run."""
    return find_unqueued_reminders(Database(spark, data_dir), as_of)


def measure_daily_runs(court: Tables) -> DataFrame:
    """Count expected and queued messages per run date.

    One message is expected per hearing and distinct valid number. It counts regardless of when it was queued.
    """
    queued = court.message_events.where(is_event_kind("queued"))
    date_range = queued.agg(
        *[
            shift_days(court_date(agg_fn("occurred_at")), LEAD_DAYS)
            for agg_fn in (F.min, F.max)
        ]
    ).first()
    hearings = court.calendar.where(col(DAY_COLUMN).between(*date_range)).withColumn(
        "as_of", run_date("start_at")
    )
    due = stage(
        recipients(court, hearings.join(court.cases, "case_id")).select(
            "hearing_id", "party_id", "as_of"
        )
    )
    numbers = stage(get_textable_numbers(semi_join(court.phones, due, ["party_id"])))

    expected = join_groups(due, numbers.groupBy("party_id").count(), ["party_id"])
    matched = (
        queued.select("hearing_id", "e164")
        .distinct()
        .join(due, "hearing_id")
        .join(numbers, ["party_id", "e164"])
    )
    return (
        expected.groupBy("as_of")
        .agg(F.sum("count").alias("owed_count"))
        .join(
            matched.groupBy("as_of").agg(count("*").alias("queued_count")),
            "as_of",
            "left",
        )
        .fillna(0)
        .withColumn("run_missed", col("queued_count") == 0)
    )


@job
def daily_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed runs by comparing expected and queued counts for each run date the gateway log covers."""
    return measure_daily_runs(Database(spark, data_dir))
