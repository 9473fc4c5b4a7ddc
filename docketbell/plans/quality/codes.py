"""Decode stored codes and find those missing from the lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from docketbell.functions.text import folded
from docketbell.jobs import job
from docketbell.operators.joins import union_by_name
from docketbell.operators.lookups import decode_lookup, lookup_family
from docketbell.schema import CASES, PHONES, SESSIONS
from docketbell.settings import ROOM_LOOKUP_TYPE
from docketbell.sources.database import Database, Tables

CODED_COLUMNS = (
    (SESSIONS, "room_code", ROOM_LOOKUP_TYPE),
    (CASES, "case_type", "CaseType"),
    (PHONES, "phone_type", "PhoneType"),
)


def decode_coded_columns(court: Tables) -> DataFrame:
    """Return one decoded row per coded value. Codes and lookup types are case- and whitespace-sensitive."""
    return union_by_name(
        decode_lookup(
            court[spec.name], court.lookups, column, lookup_type, "description"
        ).select(
            lit(spec.name).alias("table_name"),
            col(spec.key).alias("key_value"),
            col(column).alias("lookup_code"),
            "description",
        )
        for spec, column, lookup_type in CODED_COLUMNS
    )


@job
def decode_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description of every room code, case type and phone type, or null if unmapped in its lookup type."""
    return decode_coded_columns(Database(spark, data_dir))


def find_unmapped_rooms(court: Tables) -> DataFrame:
    """Return usage statistics for room codes missing from the lookup table.

    `suggested_code` is the lowest known code that differs only in letter case or padding.
    """
    known_codes = lookup_family(court.lookups, ROOM_LOOKUP_TYPE).select(
        col("lookup_code").alias("room_code")
    )
    session_stats = court.hearings.groupBy("session_id").agg(
        count("*").alias("hearings"),
        F.min("start_at").alias("first"),
        F.max("start_at").alias("last"),
    )
    unmapped = (
        court.sessions.join(known_codes, "room_code", "left_anti")
        .join(session_stats, "session_id", "left")
        .groupBy("room_code")
        .agg(
            count("*").alias("session_count"),
            zeroifnull(F.sum("hearings")).alias("hearing_count"),
            F.min("first").alias("first_start_at"),
            F.max("last").alias("last_start_at"),
        )
    )
    normalized_code = folded("room_code").alias("spelling")
    suggestions = known_codes.groupBy(normalized_code).agg(
        F.min("room_code").alias("suggested_code")
    )
    return (
        unmapped.select("*", normalized_code)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


@job
def unmapped_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped codes that leave reminders without a room, with affected hearing counts and a suggested fix."""
    return find_unmapped_rooms(Database(spark, data_dir))
