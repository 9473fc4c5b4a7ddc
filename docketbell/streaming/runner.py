"""Helpers for writing streams to tables, with checkpointing so they can resume after a restart."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from docketbell.functions.dates import court_date
from docketbell.settings import STREAM_INTERVAL
from docketbell.sources.batches import KeyedTable
from docketbell.sources.day_folders import DatePartitionedTable, collect_distinct_dates
from docketbell.sources.storage import scratch_scope, run_concurrently, stage

OnBatch = Callable[[DataFrame, int], None]
Total = tuple[Callable[[str], Column], Column]


def run_stream(stream_df: DataFrame, folder: str, on_batch: OnBatch) -> None:
    """Pass each micro-batch of new or updated rows to `on_batch`, which must be idempotent.

    Returns once all available input is processed. If the session sets a stream interval, polls until stopped instead.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            on_batch(batch_df, batch_id)

    interval = spark.conf.get(STREAM_INTERVAL, None)
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(events: DataFrame, folder: str, on_batch: OnBatch) -> None:
    """Like `run_stream`, but deduplicate by `event_id`, no matter how late a duplicate arrives.

    Duplicates within a batch are dropped in the tasks that read them. Duplicates of earlier events have the same
    `occurred_at`, so seen IDs are partitioned by day and each batch is checked only against the days it contains.
    """
    spark = events.sparkSession
    seen_ids = DatePartitionedTable(
        spark, f"{folder}/seen", "day", "day date, event_id bigint, batch bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = stage(
            batch_df.distinct().withColumn("day", court_date("occurred_at")), spark
        )
        if batch_id:
            previous_ids = seen_ids.read(
                collect_distinct_dates(new_events, "day")
            ).where(col("batch") < batch_id)
            new_events = stage(
                new_events.join(
                    previous_ids.join(new_events, "event_id", "left_semi"),
                    "event_id",
                    "left_anti",
                )
            )
        write_seen_ids = partial(
            seen_ids.add_batch, new_events.select("day", "event_id"), batch_id
        )
        run_concurrently(
            spark,
            call,
            [write_seen_ids, partial(on_batch, new_events.drop("day"), batch_id)],
        )

    run_stream(events, folder, process_batch)


def maintain_running_totals(
    events: DataFrame,
    folder: str,
    keys: Sequence[str],
    totals: Mapping[str, Total],
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Maintain and return per-key aggregates of deduplicated events, plus `derived_columns` computed from them.

    Each total is an (aggregate function, input column) pair. The function must support re-aggregating its own
    results, like sum, min or max, so that each batch only needs the stored rows for its own keys.
    """
    input_columns = [column.alias(name) for name, (_, column) in totals.items()]
    inputs = events.select("event_id", "occurred_at", *keys, *input_columns)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, (agg_func, _) in totals.items()]
        )
        return aggregated.withColumns(dict(derived_columns or {}))

    table = KeyedTable(
        events.sparkSession, folder, aggregate_totals(inputs).schema.toDDL(), keys
    )

    def upsert_totals(new_events: DataFrame, batch_id: int) -> None:
        previous_totals = table.read(before=batch_id, of=new_events).select(
            *keys, *totals
        )
        table.upsert(
            aggregate_totals(
                new_events.select(*keys, *totals).unionByName(previous_totals)
            ),
            batch_id,
        )

    run_deduplicated_stream(inputs, folder, upsert_totals)
    return table.read()


def materialize_aggregate(
    aggregate_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    delete_condition: Column | bool = False,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, deleting rows that match `delete_condition`, and return the table."""
    table = KeyedTable(
        aggregate_df.sparkSession, folder, aggregate_df.schema.toDDL(), keys
    )
    run_stream(
        aggregate_df,
        folder,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, delete_condition),
    )
    return table.read()
