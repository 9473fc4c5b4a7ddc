"""Correlate inbound replies with outbound messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, struct, when

from docketbell.functions.dates import HOUR, SECOND, micros_between
from docketbell.jobs import job
from docketbell.operators.joins import semi_join
from docketbell.operators.ordering import OrderedGroups
from docketbell.plans.messaging.events import extract_consent_commands, is_event_kind
from docketbell.sources.database import Database
from docketbell.sources.storage import stage


def attach_reminders(events: DataFrame, max_wait_hours: int) -> DataFrame:
    """As-of join each reply to the latest reminder queued for its phone number within `max_wait_hours`.

    A single ordered pass over each number's events avoids generating every reply-reminder pair.
    """
    timeline = events.where(is_event_kind("queued", "reply")).select(
        "e164",
        "occurred_at",
        is_event_kind("reply").alias("is_reply"),
        "event_id",
        "message_id",
        "hearing_id",
    )
    reminder = when(~col("is_reply"), struct("message_id", "hearing_id", "occurred_at"))
    groups = OrderedGroups.of(
        stage(timeline.distinct()), ["e164"], ["occurred_at", "is_reply", "event_id"]
    )
    replies = groups.previous("reminder", reminder).rows().where("is_reply")

    wait_micros = micros_between("reminder.occurred_at", "occurred_at")
    within_tolerance = wait_micros <= max_wait_hours * HOUR
    return replies.select(
        "event_id",
        "e164",
        when(within_tolerance, col("reminder.message_id")).alias("reminder_message_id"),
        when(within_tolerance, col("reminder.hearing_id")).alias("hearing_id"),
        when(within_tolerance, floor(wait_micros / SECOND)).alias("wait_seconds"),
    )


@job
def match_replies(
    spark: SparkSession, data_dir: str, *, max_wait_hours: int = 168
) -> DataFrame:
    """Match each reply to its most likely reminder: the last one queued for its number, within a week by default."""
    return attach_reminders(Database(spark, data_dir).message_events, max_wait_hours)


def find_texts_after_stop(events: DataFrame) -> DataFrame:
    """Forward-fill each phone number's latest consent command and return the messages queued while opted out."""
    commands = stage(extract_consent_commands(events))
    queued = events.where(is_event_kind("queued")).select(
        "e164", "occurred_at", "event_id", "message_id", "hearing_id"
    )
    queued = semi_join(queued, commands, ["e164"]).distinct()
    timeline = stage(queued.unionByName(commands, allowMissingColumns=True))
    is_command = col("opted_out").isNotNull()
    # Sort messages before commands on timestamp ties, since the sender could not have seen a simultaneous STOP.
    groups = OrderedGroups.of(
        timeline.withColumn("rank", is_command),
        ["e164"],
        ["occurred_at", "rank", "event_id"],
    )
    with_consent = groups.previous(
        "command", when(is_command, struct("opted_out", "occurred_at"))
    ).rows()
    return with_consent.where(~is_command & col("command.opted_out")).select(
        "event_id",
        "message_id",
        "e164",
        "hearing_id",
        col("occurred_at").alias("queued_at"),
        col("command.occurred_at").alias("opted_out_at"),
    )


@job
def texts_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages queued while their number's latest command was STOP, for the court's compliance review."""
    return find_texts_after_stop(Database(spark, data_dir).message_events)
