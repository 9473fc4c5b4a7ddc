"""Normalize and deduplicate phone records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from docketbell.functions.phones import (
    clean_type,
    e164,
    extension,
    is_listed_type,
    is_mobile_type,
    phone_status,
)
from docketbell.functions.text import folded
from docketbell.jobs import job
from docketbell.plans.reminders.recipients import filter_dialable_phones
from docketbell.sources.database import Database


def parse_numbers(phones: DataFrame) -> DataFrame:
    """Return each record's `phone_status`, plus `e164` and `extension` for valid numbers."""
    is_valid = col("phone_status") == "valid"
    return phones.withColumn("phone_status", phone_status()).select(
        "phone_id",
        "party_id",
        "phone_status",
        when(is_valid, e164()).alias("e164"),
        when(is_valid, extension()).alias("extension"),
    )


@job
def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each phone record into an E.164 number and extension, or report why it is invalid."""
    return parse_numbers(Database(spark, data_dir).phones)


def clean_labels(phones: DataFrame) -> DataFrame:
    """Return each record's `clean_type` and whether the daily list accepts (`listed`) or wrongly omits it (`missed`)."""
    return phones.select(
        "phone_id",
        "party_id",
        clean_type().alias("clean_type"),
        is_listed_type().alias("listed"),
        (is_mobile_type() & ~is_listed_type()).alias("missed"),
    )


@job
def normalize_phone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize phone types and flag mobile numbers missed by the daily list's exact-match filter."""
    return clean_labels(Database(spark, data_dir).phones)


def deduplicate_phones(phones: DataFrame) -> DataFrame:
    """Return one row per party and dialable number, with the phone ID to keep and counts of records and formats."""
    first_mobile_id = F.min(when(is_mobile_type(), col("phone_id")))
    return (
        filter_dialable_phones(phones)
        .groupBy("party_id", "e164")
        .agg(
            coalesce(first_mobile_id, F.min("phone_id")).alias("kept_phone_id"),
            first_mobile_id.isNotNull().alias("is_mobile"),
            count("*").alias("entry_count"),
            count_distinct("phone_number").alias("format_count"),
        )
    )


@job
def dedupe_phone_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each party's phone records by normalized number, preferring a mobile record."""
    return deduplicate_phones(Database(spark, data_dir).phones)


def find_shared_numbers(phones: DataFrame, parties: DataFrame) -> DataFrame:
    """Return numbers shared by multiple existing parties, with party, record and surname counts.

    Many distinct surnames suggest an office rather than a family.
    """
    party_numbers = (
        filter_dialable_phones(phones)
        .groupBy("e164", "party_id")
        .count()
        .join(parties, "party_id")
    )
    number_stats = party_numbers.groupBy("e164").agg(
        count("*").alias("party_count"),
        F.sum("count").alias("entry_count"),
        count_distinct(folded("last_name")).alias("surname_count"),
        F.min("party_id").alias("first_party_id"),
    )
    return number_stats.where(col("party_count") > 1)


@job
def shared_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers shared by multiple parties, where a reminder may reach the wrong person."""
    court = Database(spark, data_dir)
    return find_shared_numbers(court.phones, court.parties)
