"""Propagate calendar changes to reminders that were already published or sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from docketbell.functions.columns import first_match
from docketbell.functions.dates import run_date, shift_days
from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.operators.partitioning import choose_partition_count
from docketbell.plans.changes.edits import (
    apply_latest_changes,
    is_delete,
    latest_changes,
)
from docketbell.plans.reminders.pairing import (
    build_bulk_reminders,
    get_defendant_contacts,
)
from docketbell.plans.reminders.publishing import publish_missing_lists
from docketbell.settings import LEAD_DAYS
from docketbell.sources.database import DAY_COLUMN, Database, Tables
from docketbell.sources.day_folders import DatePartitionedTable, collect_distinct_dates
from docketbell.sources.storage import resolve_output_folder, stage


def refresh_lists(
    tables: Tables,
    changes: DataFrame,
    lists: DatePartitionedTable,
    contacts: DataFrame | None = None,
) -> DataFrame:
    """Rewrite the published lists affected by `changes`, and return the `added` and `removed` rows.

    Only the run dates for each changed hearing's old and new start times are recomputed. They are diffed against the
    published data, so rerunning completes an interrupted refresh.
    """
    latest = stage(latest_changes(changes))
    old_starts = tables.hearings.join(latest, "hearing_id", "left_semi").select(
        "start_at"
    )
    run_dates = collect_distinct_dates(
        old_starts.union(latest.where(~is_delete()).select("start_at")),
        run_date("start_at"),
    )

    updated = apply_latest_changes(
        tables.calendar.where(shift_days(DAY_COLUMN, -LEAD_DAYS).isin(run_dates)),
        latest,
    )
    calendar = stage(updated.drop("last_change_id"))
    rebuilt = build_bulk_reminders(tables, calendar, contacts)
    combined = rebuilt.withColumn("fresh", lit(True)).unionByName(
        lists.read(run_dates).withColumn("fresh", lit(False))
    )
    # Range partitioning co-locates equal rows and clusters by date, so one shuffle serves both the diff and the write.
    combined = combined.repartitionByRange(
        2 * choose_partition_count(calendar), *rebuilt.columns
    )
    change_type = first_match(
        {"added": bool_and("fresh"), "removed": ~bool_or("fresh")}
    )
    compared = stage(
        combined.groupBy(*rebuilt.columns).agg(change_type.alias("difference"))
    )

    differences = compared.dropna(subset=["difference"]).select(
        "difference", *rebuilt.columns
    )
    if stale_dates := collect_distinct_dates(differences, "as_of"):
        current = compared.where(
            col("as_of").isin(stale_dates) & ~col("difference").eqNullSafe("removed")
        )
        lists.replace_days(current.drop("difference"), stale_dates, gathered=True)
    return differences


@job
def refresh_reminder_lists(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the published daily lists after calendar changes, and return the added and removed rows.

    Any lists missing from `out_dir` are first backfilled from the stored calendar.
    """
    tables = Database(spark, data_dir).snapshot()
    out_dir = resolve_output_folder(spark, out_dir)
    contacts = stage(get_defendant_contacts(tables))
    lists = publish_missing_lists(spark, tables, out_dir, contacts=contacts)
    return refresh_lists(tables, tables.hearing_changes, lists, contacts)


def notices_due(tables: Tables) -> DataFrame:
    """Return notices for numbers reminded before a hearing's latest change, comparing it with the stored hearing."""
    stored = tables.hearings.select(
        "hearing_id",
        col("start_at").alias("old_start_at"),
        col("session_id").alias("old_session_id"),
    )
    notice_type = first_match(
        {
            "cancelled": is_delete(),
            "rescheduled": col("start_at") != col("old_start_at"),
            "moved": col("session_id") != col("old_session_id"),
        }
    )
    changed = (
        latest_changes(tables.hearing_changes)
        .join(stored, "hearing_id")
        .where(notice_type.isNotNull())
    )
    queued = tables.message_events.where(col("event_kind") == "queued")
    reminded = queued.groupBy("hearing_id", "e164").agg(
        F.min("occurred_at").alias("reminded_at")
    )
    stale_reminders = join_groups(reminded, changed, ["hearing_id"]).where(
        col("reminded_at") < col("changed_at")
    )
    return stale_reminders.select(
        "hearing_id",
        "e164",
        notice_type.alias("notice"),
        "old_start_at",
        when(~is_delete(), col("start_at")).alias("new_start_at"),
        when(~is_delete(), col("session_id")).alias("new_session_id"),
    )


@job
def correction_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone numbers already reminded of a hearing that has since been cancelled, rescheduled or moved."""
    return notices_due(Database(spark, data_dir))
