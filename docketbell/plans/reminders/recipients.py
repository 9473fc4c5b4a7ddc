"""Resolve each case's reminder recipient and their normalized phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from docketbell.functions.phones import e164, is_dialable, is_listed_type
from docketbell.operators.joins import flag_matches, join_groups
from docketbell.plans.reminders.pairing import get_phones_for_hearings
from docketbell.sources.database import Tables
from docketbell.sources.storage import stage

# Recipient reachability levels in ascending order; each level implies the previous ones.
HAS_LINK, HAS_PHONE, HAS_MOBILE, HAS_DIALABLE = range(4)


def recipients(tables: Tables, cases: DataFrame | None = None) -> DataFrame:
    """Return the `cases` (default: all) whose first defendant, renamed to `party_id`, has a `case_parties` row."""
    defendants = (tables.cases if cases is None else cases).withColumnRenamed(
        "first_defendant_id", "party_id"
    )
    return defendants.join(tables.case_parties, ["case_id", "party_id"], "left_semi")


def filter_dialable_phones(phones: DataFrame) -> DataFrame:
    """Return dialable phone entries with the normalized number added as `e164`."""
    return phones.where(is_dialable()).withColumn("e164", e164())


def get_textable_numbers(phones: DataFrame) -> DataFrame:
    """Return each party's distinct E.164 numbers from dialable entries of a textable phone type."""
    return (
        filter_dialable_phones(phones.where(is_listed_type()))
        .select("party_id", "e164")
        .distinct()
    )


def join_recipient_numbers(tables: Tables, hearings: DataFrame) -> DataFrame:
    """Join a small set of hearings to their cases and to each of their recipients' E.164 numbers."""
    # Staging stops Spark from pushing the expensive number validation down to the full scan of the phones table.
    numbers = get_textable_numbers(stage(get_phones_for_hearings(tables, hearings)))
    return recipients(tables, hearings.join(tables.cases, "case_id")).join(
        numbers, "party_id"
    )


def count_hearings_per_recipient(tables: Tables) -> DataFrame:
    """Compute each recipient's `hearing_count`, pre-aggregating by case to avoid joining hearings to phones."""
    per_case = tables.hearings.groupBy("case_id").count()
    return (
        recipients(tables)
        .join(per_case, "case_id")
        .groupBy("party_id")
        .agg(F.sum("count").alias("hearing_count"))
    )


def classify_case_reachability(tables: Tables) -> DataFrame:
    """Add the `reach` level of each case's first defendant (`party_id`), or null if they are not linked to the case."""
    level = (
        when(~is_listed_type(), HAS_PHONE)
        .when(is_dialable(), HAS_DIALABLE)
        .otherwise(HAS_MOBILE)
    )
    max_reach_per_party = tables.phones.groupBy("party_id").agg(
        F.max(level).alias("reach")
    )
    defendants = tables.cases.withColumnRenamed("first_defendant_id", "party_id")
    flagged_defendants = flag_matches(
        defendants, tables.case_parties, ["case_id", "party_id"], "linked"
    )
    reach = when(col("linked"), coalesce("reach", lit(HAS_LINK)))
    return join_groups(
        flagged_defendants, max_reach_per_party, ["party_id"], "left"
    ).withColumn("reach", reach)
