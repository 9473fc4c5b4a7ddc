"""Standalone jobs for each filter and join in the daily list pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from docketbell.jobs import job
from docketbell.operators.lookups import decode_rooms, lookup_family
from docketbell.plans.reminders import pairing
from docketbell.settings import EXTRACT_DATE, LEAD_DAYS, ROOM_LOOKUP_TYPE
from docketbell.sources.database import Database


@job
def due_hearings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return the hearings due for a reminder on `as_of`."""
    return pairing.hearings_due(Database(spark, data_dir).calendar, as_of, lead_days)


@job
def textable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone entries whose type the daily list accepts."""
    return pairing.filter_textable_phones(Database(spark, data_dir).phones)


@job
def room_codes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room code in the lookup table with the number of sessions that use it."""
    database = Database(spark, data_dir)
    session_counts = database.sessions.groupBy(
        col("room_code").alias("lookup_code")
    ).agg(count("*").alias("session_count"))
    return (
        lookup_family(database.lookups, ROOM_LOOKUP_TYPE)
        .join(session_counts, "lookup_code", "left")
        .fillna(0)
    )


@job
def session_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its room description, or null if the room code is unknown."""
    database = Database(spark, data_dir)
    return decode_rooms(database.sessions, database.lookups)


@job
def first_defendant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each case to its first defendant's `case_parties` row, dropping unmatched cases."""
    database = Database(spark, data_dir)
    return pairing.join_first_defendant(database.cases, database.case_parties)


@job
def first_defendant_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each linked first defendant to their textable phone entries."""
    return pairing.join_phones(
        first_defendant_links(spark, data_dir), textable_entries(spark, data_dir)
    )


@job
def first_defendant_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each linked first defendant to their case's hearings."""
    return pairing.join_hearings(
        first_defendant_links(spark, data_dir), Database(spark, data_dir).hearings
    )


@job
def hearings_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hearings that have a matching session, with its room code and judge."""
    database = Database(spark, data_dir)
    return pairing.join_sessions(database.hearings, database.sessions)


@job
def hearings_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hearings that have a matching hearing type, with its code and description."""
    database = Database(spark, data_dir)
    return pairing.join_hearing_types(database.hearings, database.hearing_types)


@job
def unfolded_reminders(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return a day's reminders before deduplication, with one row per pair of hearing and phone entry."""
    database = Database(spark, data_dir)
    hearings = pairing.enrich_hearings(
        database, pairing.hearings_due(database.calendar, as_of)
    )
    defendants = pairing.join_first_defendant(
        pairing.join_hearings(database.cases, hearings), database.case_parties
    )
    return pairing.project_reminders(
        pairing.join_phones(defendants, pairing.filter_textable_phones(database.phones))
    )


@job
def folded_reminders(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return a day's deduplicated reminders, each with the number of hearing-phone pairs it represents."""
    database = Database(spark, data_dir)
    return pairing.build_distinct_reminders(
        database, pairing.hearings_due(database.calendar, as_of)
    )
