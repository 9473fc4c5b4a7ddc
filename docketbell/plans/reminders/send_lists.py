"""Reminder lists deduplicated by normalized (E.164) phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    size,
    sort_array,
)

from docketbell.functions.dates import run_date
from docketbell.functions.phones import is_mobile_type
from docketbell.jobs import job
from docketbell.operators.joins import semi_join
from docketbell.plans.reminders.pairing import (
    APPEARANCE_KEY,
    get_distinct_appearances,
    distinct_entries,
)
from docketbell.plans.reminders.recipients import (
    filter_dialable_phones,
    get_textable_numbers,
    recipients,
)
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage


def deduplicate_texts_by_number(tables: Tables) -> DataFrame:
    """Return one row per hearing and recipient mobile number, with that number's lowest `phone_id` and entry count."""
    mobiles = (
        filter_dialable_phones(tables.phones.where(is_mobile_type()))
        .groupBy("party_id", "e164")
        .agg(F.min("phone_id").alias("phone_id"), count("*").alias("entry_count"))
    )
    texts = tables.hearings.join(
        recipients(tables).join(mobiles, "party_id"), "case_id"
    )
    as_of = run_date("start_at").alias("as_of")
    return texts.select(
        "hearing_id", "e164", as_of, "party_id", "phone_id", "entry_count"
    )


@job
def dedupe_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the send list with one text per hearing and normalized mobile number, regardless of label or format."""
    return deduplicate_texts_by_number(Database(spark, data_dir))


def build_digest_by_number(tables: Tables) -> DataFrame:
    """Aggregate hearing and recipient counts, earliest start time and case numbers by date and phone number."""
    daily_case_stats = tables.calendar.groupBy("case_id", "hearing_date").agg(
        count("*").alias("hearing_count"), F.min("start_at").alias("start_at")
    )
    contacts = recipients(tables).join(get_textable_numbers(tables.phones), "party_id")
    # Cases are already unique per phone number and date, so no collected set is larger than the digest's case list.
    return (
        daily_case_stats.join(contacts, "case_id")
        .groupBy("hearing_date", "e164")
        .agg(
            F.sum("hearing_count").alias("hearing_count"),
            size(collect_set("party_id")).cast("bigint").alias("party_count"),
            F.min("start_at").alias("first_start_at"),
            sort_array(collect_set("case_number")).alias("case_numbers"),
        )
    )


@job
def recipient_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each phone number's hearings on the same day into a single reminder."""
    return build_digest_by_number(Database(spark, data_dir))


def find_duplicate_texts(tables: Tables) -> DataFrame:
    """Count reminder rows (`text_count`) and raw formats (`format_count`) per appearance and duplicated number."""
    # Duplicate numbers depend only on the party, so join just the few affected parties to hearings.
    duplicate_numbers = (
        filter_dialable_phones(distinct_entries(tables.phones))
        .groupBy("party_id", "e164")
        .agg(
            count("*").alias("text_count"),
            count_distinct("phone_number").alias("format_count"),
        )
        .where(col("text_count") > 1)
    )
    affected_cases = stage(
        recipients(tables)
        .select("case_id", "party_id")
        .join(duplicate_numbers, "party_id")
    )
    texts = get_distinct_appearances(
        tables, semi_join(tables.hearings, affected_cases, ["case_id"])
    ).join(affected_cases, "case_id")
    return texts.select(*APPEARANCE_KEY, "e164", "text_count", "format_count")


@job
def double_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers that the daily lists would text more than once about the same hearing."""
    return find_duplicate_texts(Database(spark, data_dir))
