"""Sessionize the text messages exchanged with each phone number into conversations.

Spark's session windows require a watermark and drop late data. Here a late message can still merge two
conversations, so the output table itself serves as the state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, unix_micros

from docketbell.functions.columns import ColumnOrName, floor_to_multiple
from docketbell.functions.dates import MINUTE, micros_between
from docketbell.jobs import job
from docketbell.plans.messaging.events import is_event_kind
from docketbell.sources.batches import KeyedTable
from docketbell.sources.database import Database
from docketbell.sources.storage import resolve_output_folder
from docketbell.streaming.runner import run_deduplicated_stream

_DDL = "e164 string, started_at timestamp_ltz, ended_at timestamp_ltz, sent_count bigint, reply_count bigint"
_KEY = ["e164", "started_at"]


def extend_conversations(
    existing: DataFrame, messages: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and updated conversations, plus existing ones that were merged into another, flagged `absorbed`.

    `existing` holds the stored conversations for the phone numbers in `messages`.
    """
    gap_micros = gap_minutes * MINUTE
    message_intervals = messages.select(
        "e164",
        col("occurred_at").alias("started_at"),
        col("occurred_at").alias("ended_at"),
        is_event_kind("sent").cast("bigint").alias("sent_count"),
        is_event_kind("reply").cast("bigint").alias("reply_count"),
        lit(True).alias("is_new"),
    )
    # Messages in the same gap-sized time bucket always share a conversation. Pre-aggregating them bounds the rows per
    # phone number, and thus the window partition below, by elapsed time rather than message volume.
    bucketed_intervals = _merge_intervals(
        message_intervals, floor_to_multiple(unix_micros("started_at"), gap_micros)
    )
    existing_intervals = existing.withColumn("is_new", lit(False))

    window = Window.partitionBy("e164").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_conversation_start = coalesce(
        micros_between(previous_end, "started_at") > gap_micros, lit(True)
    )
    intervals = bucketed_intervals.unionByName(existing_intervals).withColumn(
        "opens", is_conversation_start
    )
    intervals = intervals.withColumn("conversation", count_if("opens").over(window))

    upserts = (
        _merge_intervals(intervals, "conversation")
        .where("is_new")
        .withColumn("absorbed", lit(False))
    )
    deletes = intervals.where(~col("is_new") & ~col("opens")).withColumn(
        "absorbed", lit(True)
    )
    return upserts.unionByName(deletes.select(*upserts.columns)).drop("is_new")


@job
def stream_conversations(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of conversations: sessions of sent messages and replies with no gap over `gap_minutes`."""
    folder = f"{resolve_output_folder(spark, out_dir)}/conversations"
    table = KeyedTable(spark, folder, _DDL, _KEY, found_by=["e164"])

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        changes = extend_conversations(
            table.read(before=batch_id, of=messages), messages, gap_minutes
        )
        table.upsert(changes, batch_id, col("absorbed"))

    events = (
        Database(spark, data_dir)
        .stream("message_events")
        .where(is_event_kind("sent", "reply"))
    )
    run_deduplicated_stream(
        events.select("event_id", "e164", "occurred_at", "event_kind"),
        folder,
        process_batch,
    )
    return table.read()


def _merge_intervals(intervals: DataFrame, group_key: ColumnOrName) -> DataFrame:
    merged = intervals.groupBy("e164", group_key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("sent_count").alias("sent_count"),
        F.sum("reply_count").alias("reply_count"),
        bool_or("is_new").alias("is_new"),
    )
    return merged.select(*_KEY, "ended_at", "sent_count", "reply_count", "is_new")
