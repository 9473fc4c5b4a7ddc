"""Streaming jobs that update the calendar and its reminder lists as hearings and change events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.plans.changes.edits import (
    CHANGE_ORDER,
    is_delete,
    invalid_changes,
    latest_changes,
)
from docketbell.plans.reminders.pairing import (
    REMINDER_DDL,
    build_reminders,
    with_run_date,
)
from docketbell.schema import HEARING_CHANGES, HEARINGS
from docketbell.sources.batches import BatchLog, KeyedTable
from docketbell.sources.database import Database
from docketbell.sources.day_folders import (
    DatePartitionedTable,
    collect_distinct_dates,
    create_empty_df,
)
from docketbell.sources.storage import resolve_output_folder, stage
from docketbell.streaming.runner import run_stream

_CHANGE_DDL = "changed_at timestamp_ltz, change_id bigint, change_kind string"


@job
def stream_reminders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append deduplicated reminders to the daily lists as hearings arrive.

    Each batch is anti-joined against only the date partitions it affects, so duplicates are dropped however late
    they arrive, without a separate state store that keeps growing.
    """
    court = Database(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/streamed_reminders"
    reminder_table = DatePartitionedTable(
        spark, f"{folder}/lists", "as_of", f"as_of date, {REMINDER_DDL}, batch bigint"
    )

    def process_batch(hearings: DataFrame, batch_id: int) -> None:
        reminders = stage(with_run_date(build_reminders(court, stage(hearings, spark))))
        existing = reminder_table.read(
            collect_distinct_dates(reminders, "as_of")
        ).where(col("batch") < batch_id)
        reminder_table.add_batch(
            join_groups(reminders, existing, reminders.columns, "left_anti"), batch_id
        )

    run_stream(court.stream("hearings"), folder, process_batch)
    return reminder_table.read().drop("batch")


@job
def stream_hearing_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply change events to a copy of the calendar, handling late, duplicate and out-of-order events.

    Each row records the last change applied to it, and deleted hearings are kept as tombstones, so an older change
    can neither overwrite a newer one nor restore a deleted hearing. Invalid changes are quarantined.
    """
    court = Database(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/live_calendar"
    calendar = KeyedTable(
        spark, f"{folder}/hearings", f"{HEARINGS.ddl}, {_CHANGE_DDL}", ["hearing_id"]
    )
    calendar.start_from(
        court.hearings.unionByName(
            create_empty_df(spark, _CHANGE_DDL), allowMissingColumns=True
        )
    )
    quarantine = BatchLog(
        spark, f"{folder}/quarantine", f"{HEARING_CHANGES.ddl}, reason string"
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        quarantine.write(invalid_changes(changes), batch_id)
        latest_in_batch = stage(latest_changes(changes), spark)
        applied = calendar.changes(before=batch_id, of=latest_in_batch)
        applied = applied.select("hearing_id", struct(*CHANGE_ORDER).alias("applied"))
        candidates = latest_in_batch.join(applied, "hearing_id", "left")
        calendar.upsert(
            candidates.where(
                isnull("applied") | (struct(*CHANGE_ORDER) > col("applied"))
            ),
            batch_id,
        )

    run_stream(court.stream("hearing_changes"), folder, process_batch)
    active_hearings = calendar.read().where(~is_delete().eqNullSafe(True))
    return active_hearings.select(
        *HEARINGS.columns, col("change_id").alias("last_change_id")
    )
