"""The daily reminder list, its variants and its regression check."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from docketbell.functions.dates import court_today, date_of, run_date
from docketbell.jobs import job
from docketbell.operators.joins import join_groups, semi_join
from docketbell.operators.ordering import number_rows
from docketbell.operators.partitioning import choose_partition_count
from docketbell.plans.reminders import pairing
from docketbell.settings import EXTRACT_DATE, LEAD_DAYS, TEXTABLE_TYPES
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage


def build_daily_list(
    court: Tables,
    as_of: date | None = None,
    lead_days: int | Sequence[int] = LEAD_DAYS,
    phone_types: Sequence[str] = TEXTABLE_TYPES,
) -> DataFrame:
    """Build the reminder list for `as_of` (default: today in the court's time zone), sorted in sending order."""
    due = pairing.hearings_due(court.calendar, as_of or court_today(), lead_days)
    return pairing.sort_by_sending_order(
        pairing.build_reminders(court, due, phone_types)
    )


@job
def hearing_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = EXTRACT_DATE,
    lead_days: int = LEAD_DAYS,
    phone_types: Sequence[str] = TEXTABLE_TYPES,
) -> DataFrame:
    """Build the daily reminder list for hearings exactly `lead_days` days ahead (seven by default).

    Each hearing on that date is joined to every mobile phone record of its case's first defendant.
    """
    return build_daily_list(Database(spark, data_dir), as_of, lead_days, phone_types)


@job
def multi_lead_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    lead_days: Sequence[int] = (7, 3, 1),
    phone_types: Sequence[str] = TEXTABLE_TYPES,
) -> DataFrame:
    """Build the daily list for several lead times in one pass, so that recipients are reminded more than once."""
    reminders = build_daily_list(
        Database(spark, data_dir), as_of, lead_days, phone_types
    )
    return reminders.select(
        datediff(date_of("start_at"), lit(as_of)).alias("lead_days"), *reminders.columns
    )


@job
def order_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list for every run date, numbering each list's rows in sending order as `list_position`."""
    court = Database(spark, data_dir)
    reminders = pairing.build_bulk_reminders(court, court.hearings)
    return number_rows(
        reminders,
        ["as_of"],
        pairing.SENDING_ORDER,
        "list_position",
        choose_partition_count(court.hearings),
    )


@job
def codefendant_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reminders for co-defendants, who are excluded from the daily job."""
    court = Database(spark, data_dir)
    codefendants = pairing.join_codefendants(court.cases, court.case_parties)
    contacts = stage(
        pairing.join_phones(codefendants, pairing.distinct_entries(court.phones))
    )
    # Most cases have no co-defendant, so filter out their hearings before further processing.
    return pairing.build_bulk_reminders(
        court, stage(semi_join(court.hearings, contacts, ["case_id"])), contacts
    )


def count_reminders(court: Tables) -> DataFrame:
    """Count hearings due and reminder rows before and after deduplication, per run date.

    Row counts are derived from pre-aggregated counts without building the full list.
    """
    phone_counts = (
        pairing.distinct_entries(court.phones)
        .groupBy("party_id")
        .agg(
            F.sum("entry_count").alias("entries"), count("*").alias("distinct_entries")
        )
    )
    contacts = join_groups(
        pairing.join_first_defendant(court.cases, court.case_parties),
        phone_counts,
        ["party_id"],
    )
    as_of = run_date("start_at").alias("as_of")
    reminder_counts = (
        pairing.join_hearings(
            contacts, pairing.get_bulk_appearances(court, court.hearings)
        )
        .groupBy(as_of)
        .agg(
            F.sum(col("hearing_count") * col("entries")).alias("paired_rows"),
            F.sum("distinct_entries").alias("reminder_rows"),
        )
    )
    hearing_counts = court.hearings.groupBy(as_of).agg(count("*").alias("hearings_due"))
    return hearing_counts.join(reminder_counts, "as_of", "left").fillna(0)


@job
def verify_reminder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reminder row counts before and after deduplication for every run date, as a regression check."""
    return count_reminders(Database(spark, data_dir))
