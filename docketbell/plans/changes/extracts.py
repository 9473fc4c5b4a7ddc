"""Detect changes by diffing two full extracts, for sources without a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, struct, when

from docketbell.functions.columns import first_match
from docketbell.jobs import job
from docketbell.schema import HEARING_VALUES
from docketbell.sources.database import Database


def diff_calendars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `changed` hearing, with the names of any changed columns."""

    def pack_values(hearings: DataFrame, alias: str) -> DataFrame:
        return hearings.select("hearing_id", struct(*HEARING_VALUES).alias(alias))

    before, after = col("old"), col("new")
    change_type = first_match(
        {
            "added": before.isNull(),
            "removed": after.isNull(),
            "changed": before != after,
        }
    )
    changed_columns = [
        when(
            (change_type == "changed") & ~before[column].eqNullSafe(after[column]),
            column,
        )
        for column in sorted(HEARING_VALUES)
    ]
    joined = pack_values(old, "old").join(pack_values(new, "new"), "hearing_id", "full")
    return joined.where(change_type.isNotNull()).select(
        "hearing_id",
        change_type.alias("difference"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
        before["start_at"].alias("old_start_at"),
        after["start_at"].alias("new_start_at"),
    )


@job
def compare_extracts(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Return the hearings that were added, removed or changed between two full extracts."""
    return diff_calendars(
        Database(spark, old_dir).hearings, Database(spark, new_dir).hearings
    )
