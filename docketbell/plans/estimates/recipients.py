"""Approximate distinct recipient counts and the most frequent phone values in the reminder lists."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
)

from docketbell.functions.dates import run_date
from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.plans.reminders.pairing import distinct_entries
from docketbell.plans.reminders.recipients import (
    count_hearings_per_recipient,
    get_textable_numbers,
    recipients,
)
from docketbell.sources.database import Database, Tables
from docketbell.sources.formats import publish
from docketbell.sources.storage import resolve_output_folder, stage

# 2^14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def daily_sketches(tables: Tables) -> DataFrame:
    """Build one HyperLogLog `sketch` of recipient phone numbers per `send_date`."""
    hearing_recipients = tables.hearings.join(recipients(tables), "case_id")
    party_days = hearing_recipients.select(
        "party_id", run_date("start_at").alias("send_date")
    ).distinct()
    by_day = party_days.join(get_textable_numbers(tables.phones), "party_id").groupBy(
        "send_date"
    )
    return by_day.agg(hll_sketch_agg("e164", SKETCH_BITS).alias("sketch"))


def recipients_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `recipients` over an inclusive date range, using only the stored sketches."""
    return sketches.where(col("send_date").between(start_date, end_date)).agg(
        _recipient_estimate()
    )


@job
def approx_monthly_recipients(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches and use them to estimate the distinct numbers texted per month and overall."""
    sketches = publish(
        daily_sketches(Database(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/recipient_sketches",
    )
    month = substring_index(col("send_date").cast("string"), "-", 2)
    overall = sketches.agg(lit("all").alias("send_month"), _recipient_estimate())
    return (
        sketches.groupBy(month.alias("send_month"))
        .agg(_recipient_estimate())
        .unionByName(overall)
    )


def find_frequent_values(tables: Tables, min_share: float) -> DataFrame:
    """Return exact counts for the phone values that make up at least `min_share` of reminder rows.

    Weighting each phone entry by its party's hearing count avoids a fan-out join with the hearings.
    """
    weighted = join_groups(
        distinct_entries(tables.phones),
        count_hearings_per_recipient(tables),
        ["party_id"],
    )
    pair_count = F.sum(col("entry_count") * col("hearing_count"))
    counts = stage(
        weighted.groupBy("phone_number").agg(pair_count.alias("estimated_count"))
    )
    return counts.where(
        col("estimated_count") / counts.agg(F.sum("estimated_count")).scalar()
        >= min_share
    )


@job
def frequent_recipients(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent raw phone values in the reminder lists, such as placeholders and office numbers."""
    return find_frequent_values(Database(spark, data_dir), min_share)


def _recipient_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("recipients")
