"""Detect duplicate cases and hearings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_replace, when

from docketbell.functions.text import OLDER_CASE_NUMBER, STANDARD_CASE_NUMBER, folded
from docketbell.jobs import job
from docketbell.operators.constraints import find_duplicate_values
from docketbell.operators.joins import join_groups
from docketbell.plans.reminders.pairing import APPEARANCE_KEY, enrich_hearings
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage


def standardize_case_numbers(cases: DataFrame) -> DataFrame:
    """Return each case's `clean_number`, with the lowest ID and count of the cases that share it.

    A case with an unrecognized number format forms its own group.
    """
    number = folded("case_number")
    is_standard = number.rlike(STANDARD_CASE_NUMBER)
    is_legacy = number.rlike(OLDER_CASE_NUMBER)
    reformatted = regexp_replace(number, OLDER_CASE_NUMBER, "$2-20$1-$3")
    cleaned = cases.select(
        "case_id",
        when(is_standard, "standard")
        .when(is_legacy, "older")
        .otherwise("other")
        .alias("number_format"),
        when(is_standard, number).when(is_legacy, reformatted).alias("clean_number"),
    )
    duplicate_groups = (
        cleaned.groupBy("clean_number")
        .agg(
            F.min("case_id").alias("first_case_id"),
            count("clean_number").alias("case_count"),
        )
        .where(col("case_count") > 1)
    )
    joined = join_groups(cleaned, duplicate_groups, ["clean_number"], "left")
    return joined.withColumn(
        "first_case_id", coalesce("first_case_id", "case_id")
    ).fillna({"case_count": 1})


@job
def normalize_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case numbers to identify duplicate cases entered in different formats."""
    return standardize_case_numbers(Database(spark, data_dir).cases)


def find_duplicate_hearings(court: Tables) -> DataFrame:
    """Return duplicate hearings, excluding the lowest ID for each appearance key.

    Types and rooms are compared by description, as shown in the daily list.
    """
    # Duplicates must share a case and start time, so enrich only that small set of candidates.
    duplicate_keys = stage(
        find_duplicate_values(court.hearings, ["case_id", "start_at"])
    )
    candidates = stage(
        enrich_hearings(
            court,
            court.hearings.join(duplicate_keys, ["case_id", "start_at"], "left_semi"),
        )
    )
    duplicate_groups = (
        candidates.groupBy(*APPEARANCE_KEY)
        .agg(
            F.min("hearing_id").alias("kept_hearing_id"), count("*").alias("group_size")
        )
        .where(col("group_size") > 1)
    )
    duplicates = join_groups(candidates, duplicate_groups, APPEARANCE_KEY).where(
        col("hearing_id") != col("kept_hearing_id")
    )
    return duplicates.select(
        "hearing_id", "case_id", "start_at", "kept_hearing_id", "group_size"
    )


@job
def duplicate_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate hearings (same case, time, type and room), which the daily list silently deduplicates."""
    return find_duplicate_hearings(Database(spark, data_dir))
