"""Constants and helpers for the gateway event log, shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from docketbell.functions.text import folded

# Outbound message statuses in ascending precedence: a delivery overrides an earlier failure.
STATUSES = ("queued", "sent", "failed", "delivered")
EVENT_ORDER = ["occurred_at", "event_id"]


def is_event_kind(*kinds: str) -> Column:
    return col("event_kind").isin(*kinds)


def first_event_time(*kinds: str) -> Column:
    """Return an aggregate expression for the earliest timestamp among events of the given kinds."""
    return F.min(when(is_event_kind(*kinds), col("occurred_at")))


def is_command(*keywords: str) -> Column:
    """Check whether an event is a reply whose entire normalized text equals one of the keywords."""
    return is_event_kind("reply") & folded("reply_text").isin(*keywords)


def extract_consent_commands(events: DataFrame) -> DataFrame:
    """Return deduplicated STOP and START replies, with `opted_out` true for STOP."""
    commands = events.where(is_command("STOP", "START"))
    return commands.select(
        "e164", *EVENT_ORDER, is_command("STOP").alias("opted_out")
    ).distinct()


def get_latest_opt_out_status(events: DataFrame) -> DataFrame:
    """Return each phone number's opt-out status based on its latest STOP or START command."""
    latest = F.max(struct(*EVENT_ORDER, "opted_out"))
    return (
        extract_consent_commands(events)
        .groupBy("e164")
        .agg(
            latest["opted_out"].alias("opted_out"),
            latest["occurred_at"].alias("decided_at"),
            count("*").alias("command_count"),
        )
    )
