"""Streaming jobs that incrementally update tables from SMS gateway callbacks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from docketbell.functions.columns import floor_to_multiple
from docketbell.functions.dates import HOUR, MINUTE, micros_between
from docketbell.jobs import job
from docketbell.plans.messaging.events import (
    EVENT_ORDER,
    STATUSES,
    first_event_time,
    is_command,
    is_event_kind,
)
from docketbell.sources.database import Database
from docketbell.sources.storage import resolve_output_folder
from docketbell.streaming.runner import maintain_running_totals, materialize_aggregate


@job
def stream_message_status(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the current status of each outgoing message. Late callbacks never downgrade a status.

    The status is the highest-ranked one seen so far. If it is `failed`, the error code comes from the latest failure.
    """
    ranked_statuses = lit(list(STATUSES))
    totals = {
        "rank": (F.max, array_position(ranked_statuses, col("event_kind"))),
        "last_failure": (
            F.max,
            when(is_event_kind("failed"), struct(*EVENT_ORDER, "error_code")),
        ),
        "hearing_id": (F.min, when(is_event_kind("queued"), col("hearing_id"))),
        "first_event_at": (F.min, col("occurred_at")),
        "last_event_at": (F.max, col("occurred_at")),
        "event_count": (F.sum, lit(1)),
    }
    status = ranked_statuses[col("rank") - 1]
    derived_columns = {
        "message_status": status,
        "error_code": when(status == "failed", col("last_failure.error_code")),
    }
    events = (
        Database(spark, data_dir)
        .stream("message_events")
        .where(is_event_kind(*STATUSES))
    )
    statuses = maintain_running_totals(
        events,
        f"{resolve_output_folder(spark, out_dir)}/message_status",
        ["message_id"],
        totals,
        derived_columns,
    )
    return statuses.select(
        "message_id",
        "message_status",
        "hearing_id",
        "error_code",
        "first_event_at",
        "last_event_at",
        "event_count",
    )


@job
def stream_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    late_minutes: int = 60,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain on-time and late callback counts per event kind and hourly UTC event-time window."""
    is_late = micros_between("occurred_at", "received_at") > late_minutes * MINUTE
    totals = {
        "timely_count": (F.sum, (~is_late).cast("int")),
        "late_count": (F.sum, is_late.cast("int")),
    }
    window_start = timestamp_micros(floor_to_multiple(unix_micros("occurred_at"), HOUR))
    events = (
        Database(spark, data_dir)
        .stream("message_events")
        .withColumn("window_start", window_start)
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/delivery_windows"
    return maintain_running_totals(
        events, folder, ["window_start", "event_kind"], totals
    )


def get_send_and_result_times(events: DataFrame) -> DataFrame:
    """Return each message's earliest send time and delivery result time. Duplicate events affect neither."""
    return (
        events.where(is_event_kind("sent", "delivered", "failed"))
        .groupBy("message_id")
        .agg(
            first_event_time("sent").alias("sent_at"),
            first_event_time("delivered", "failed").alias("settled_at"),
        )
    )


@job
def stream_unconfirmed_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_minutes: int = 60,
    now: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of messages with no delivery result within the timeout, so their status can be fetched.

    The timeout uses event time: a result that occurred in time clears the message, however late it arrives. Messages
    that have not timed out by `now` are excluded; without `now`, all messages still pending at the end of the stream
    are reported.
    """
    timeout_micros = timeout_minutes * MINUTE
    message_times = get_send_and_result_times(
        Database(spark, data_dir).stream("message_events")
    )
    delete_condition = isnull("sent_at") | (
        micros_between("sent_at", "settled_at") <= timeout_micros
    ).eqNullSafe(True)
    unconfirmed = materialize_aggregate(
        message_times,
        f"{resolve_output_folder(spark, out_dir)}/unconfirmed_messages",
        ["message_id"],
        delete_condition,
    )
    return (
        unconfirmed
        if now is None
        else unconfirmed.where(micros_between("sent_at", lit(now)) > timeout_micros)
    )


@job
def stream_opt_outs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain each phone number's opt-out status based on its latest STOP or START reply."""
    command = struct(*EVENT_ORDER, is_command("STOP").alias("opted_out"))
    totals = {"latest": (F.max, command), "command_count": (F.sum, lit(1))}
    derived_columns = {
        "opted_out": col("latest.opted_out"),
        "decided_at": col("latest.occurred_at"),
    }
    commands = (
        Database(spark, data_dir)
        .stream("message_events")
        .where(is_command("STOP", "START"))
    )
    opt_outs = maintain_running_totals(
        commands,
        f"{resolve_output_folder(spark, out_dir)}/opt_outs",
        ["e164"],
        totals,
        derived_columns,
    )
    return opt_outs.select("e164", "opted_out", "decided_at", "command_count")
