"""Merge a change feed of hearing inserts, updates and deletes into the calendar.

Only the latest valid change per hearing is applied, so duplicate and out-of-order changes do not affect the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from docketbell.functions.columns import any_null, first_match
from docketbell.jobs import job
from docketbell.plans.loading.journal import Journal
from docketbell.schema import HEARING_CHANGES, HEARING_VALUES, HEARINGS
from docketbell.sources.database import Database

CHANGE_ORDER = ["changed_at", "change_id"]


def is_delete() -> Column:
    return col("change_kind") == "delete"


def change_rejection_reason() -> Column:
    """Return the first validation rule that a change fails, or null if it is valid."""
    return first_match(
        {
            "unknown_kind": ~col("change_kind").isin("insert", "update", "delete"),
            "missing_value": ~is_delete() & any_null(HEARING_VALUES),
        }
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.where(change_rejection_reason().isNull())


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated changes to quarantine, with their rejection `reason`."""
    return (
        changes.withColumn("reason", change_rejection_reason())
        .dropna(subset=["reason"])
        .distinct()
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each hearing."""
    latest = F.max(struct(*CHANGE_ORDER, "change_kind", *HEARING_VALUES))
    return (
        valid_changes(changes)
        .groupBy("hearing_id")
        .agg(latest.alias("latest"))
        .select("hearing_id", "latest.*")
    )


def apply_latest_changes(hearings: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply each hearing's latest change as an upsert or delete, setting `last_change_id` on upserted rows."""
    upserts = latest.where(~is_delete()).select(
        *HEARINGS.columns, col("change_id").alias("last_change_id")
    )
    unchanged = hearings.join(latest, "hearing_id", "left_anti").select(
        *HEARINGS.columns
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def unapplied_changes(changes: DataFrame, journal: Journal) -> DataFrame:
    """Return each hearing's latest change if newer than any already merged, plus unreported invalid changes."""
    applied = journal.verdicts(f"{HEARING_CHANGES.ddl}, reason string").where(
        isnull("reason")
    )
    last_applied = applied.groupBy("hearing_id").agg(
        F.max(struct(*CHANGE_ORDER)).alias("applied")
    )
    incoming = latest_changes(changes).join(last_applied, "hearing_id", "left")
    newer = incoming.where(
        isnull("applied") | (struct(*CHANGE_ORDER) > col("applied"))
    ).drop("applied")
    return newer.unionByName(
        journal.unseen(invalid_changes(changes), "change_id"), allowMissingColumns=True
    )


@job
def merge_hearing_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the calendar of the database in `out_dir`, and quarantine invalid changes.

    Returns the full calendar. It is copied from `data_dir` once; later merges rewrite only the date partitions that
    lose rows and append to those that gain rows. A change older than one already merged for its hearing is ignored.
    """
    source = Database(spark, data_dir)
    target = source.output(out_dir)
    journal = Journal(target, HEARING_CHANGES.name, source).resumed()
    merge_columns = {
        "target_table": lit(HEARINGS.name),
        "action": when(is_delete(), "delete").otherwise("put"),
        "last_change_id": col("change_id"),
    }
    journal.revise(
        unapplied_changes(source.hearing_changes, journal),
        lambda df: df.withColumns(merge_columns),
    )
    return source.working_copy(target.root, [HEARINGS]).noted("hearings")
