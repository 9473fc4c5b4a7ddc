"""Hearing version history (SCD Type 2) and point-in-time views of the calendar."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from docketbell.jobs import job
from docketbell.operators.ordering import OrderedGroups
from docketbell.plans.changes.edits import (
    CHANGE_ORDER,
    apply_latest_changes,
    is_delete,
    valid_changes,
    latest_changes,
)
from docketbell.schema import HEARING_VALUES
from docketbell.sources.database import Database
from docketbell.sources.formats import publish
from docketbell.sources.storage import resolve_output_folder, stage

WEEK_AFTER_EXTRACT = datetime(2024, 3, 12, tzinfo=UTC)


def hearing_versions(hearings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the numbered versions of each hearing, using change timestamps as `valid_from` and `valid_to`.

    Only changed hearings are sorted; the rest pass through as a single open-ended version.
    """
    state = struct(
        *[when(~is_delete(), col(column)).alias(column) for column in HEARING_VALUES]
    )
    change_states = (
        valid_changes(changes)
        .select("hearing_id", *CHANGE_ORDER, state.alias("state"))
        .distinct()
    )
    changed_ids = stage(valid_changes(changes).select("hearing_id").distinct())
    # Baseline rows get a null `changed_at` in the union, so they sort before every change.
    baseline = hearings.join(changed_ids, "hearing_id").select(
        "hearing_id", struct(*HEARING_VALUES).alias("state")
    )
    states = stage(change_states.unionByName(baseline, allowMissingColumns=True))

    hearing_exists = col("state.start_at").isNotNull()
    versions = (
        OrderedGroups.of(states, ["hearing_id"], CHANGE_ORDER)
        .previous("earlier_state", col("state"))
        .where(~col("state").eqNullSafe(col("earlier_state")))
        .total("version_number", hearing_exists.cast("int"))
        .following("valid_to", col("changed_at"))
        .rows()
        .where(hearing_exists)
        .select(
            "hearing_id",
            "version_number",
            "state.*",
            col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
    unchanged = hearings.join(changed_ids, "hearing_id", "left_anti").withColumn(
        "version_number", lit(1)
    )
    return versions.unionByName(unchanged, allowMissingColumns=True)


@job
def hearing_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every hearing version with its validity interval, as an audit trail for reminders."""
    database = Database(spark, data_dir)
    versions = hearing_versions(database.hearings, database.hearing_changes)
    return publish(versions, f"{resolve_output_folder(spark, out_dir)}/hearing_history")


@job
def calendar_at(
    spark: SparkSession, data_dir: str, *, moment: datetime = WEEK_AFTER_EXTRACT
) -> DataFrame:
    """Reconstruct the calendar as of `moment`, applying only the changes received by then."""
    database = Database(spark, data_dir)
    return apply_latest_changes(
        database.hearings,
        latest_changes(database.hearing_changes.where(col("received_at") <= moment)),
    )
