"""Expand recurring schedules into hearings and load them into the calendar."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from docketbell.jobs import job
from docketbell.operators.constraints import flag_orphans
from docketbell.operators.keys import assign_keys, key_high_water_mark
from docketbell.plans.calendar.series import (
    requested_hearings,
    series_rejection_reason,
    unscheduled_requests,
)
from docketbell.plans.loading.inserts import append_query
from docketbell.plans.loading.journal import Journal
from docketbell.schema import CASES, HEARING_TYPES, HEARING_VALUES, HEARINGS, SESSIONS
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage

_CALENDAR_TABLES = (HEARING_TYPES, SESSIONS, CASES, HEARINGS)


def decide_series(court: Tables, series: DataFrame) -> DataFrame:
    """Return the hearings of valid series with generated keys, plus invalid series with their rejection `reason`."""
    reason = coalesce(series_rejection_reason(), when(col("orphaned"), "foreign_key"))
    validated = stage(
        flag_orphans(series, HEARINGS, court, "orphaned").select(
            *series.columns, reason.alias("reason")
        )
    )
    hearings = requested_hearings(validated.where(isnull("reason")))
    high_water = key_high_water_mark("hearing_id", court.hearings)
    keyed = assign_keys(
        hearings, "hearing_id", lit(True), high_water, ["series_id", "start_at"]
    )
    results = keyed.unionByName(
        validated.dropna(subset=["reason"]), allowMissingColumns=True
    )
    return results.withColumn("target_table", lit(HEARINGS.name))


def append_series(database: Database, series: DataFrame) -> DataFrame:
    """Append the hearings of each unprocessed series, and return all hearings loaded from series so far."""
    journal = Journal(database, "hearing_series").resumed()
    journal.append(
        journal.unseen(series, "series_id"), partial(decide_series, database.snapshot())
    )
    return (
        journal.verdicts(f"{HEARINGS.ddl}, series_id bigint, reason string")
        .where(isnull("reason"))
        .drop("reason")
    )


@job
def append_recurring_hearings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Expand recurring schedules into individual hearings and append them all to the calendar with generated keys."""
    source = Database(spark, data_dir)
    return append_series(
        source.working_copy(out_dir, _CALENDAR_TABLES), source.hearing_series
    )


@job
def fill_calendar_gaps(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and append the requested hearings missing from the calendar, and return the full calendar."""
    source = Database(spark, data_dir)
    database = source.working_copy(out_dir, _CALENDAR_TABLES)
    # Replay any interrupted load first so that its hearings are not treated as missing.
    Journal(database, "hearing_series").resumed()
    series = flag_orphans(source.hearing_series, HEARINGS, database, "orphaned").where(
        ~col("orphaned")
    )
    append_query(
        database,
        "hearings",
        unscheduled_requests(series, database.hearings).select(*HEARING_VALUES),
    )
    return database.hearings
