"""Approximate case age percentiles and stratified sampling of hearings for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, lit, percentile_approx, xxhash64

from docketbell.functions.dates import month_start
from docketbell.jobs import job
from docketbell.operators.ordering import top_n_per_group
from docketbell.sources.database import Database, Tables

AGE_PERCENTS = (50, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_case_ages(tables: Tables) -> DataFrame:
    """Return exact hearing counts and approximate case age percentiles per type code, for cases with a filing date."""
    age_days = datediff("hearing_date", "filed_date")
    quantiles = percentile_approx(
        age_days, [percent / 100 for percent in AGE_PERCENTS], QUANTILE_ACCURACY
    )
    return (
        tables.calendar.join(tables.cases.dropna(subset=["filed_date"]), "case_id")
        .join(tables.hearing_types, "hearing_type_id")
        .groupBy("type_code")
        .agg(
            count("*").alias("hearing_count"),
            *[
                quantiles[index].alias(f"p{percent}_days")
                for index, percent in enumerate(AGE_PERCENTS)
            ],
        )
    )


@job
def approx_case_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the days from filing to hearing for each hearing type, using a mergeable sketch."""
    return estimate_case_ages(Database(spark, data_dir))


def stratified_sample(hearings: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample the hearings with the lowest id hashes in each stratum, independent of row order and partitioning."""
    stratum_key = ["hearing_month", "hearing_type_id"]
    with_month = hearings.withColumn("hearing_month", month_start("start_at"))
    sampled = top_n_per_group(
        with_month,
        stratum_key,
        [xxhash64(lit(seed), "hearing_id"), "hearing_id"],
        per_stratum,
        "draw",
    )
    stratum_sizes = with_month.groupBy(*stratum_key).agg(
        count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_key).select(
        "hearing_id", *stratum_key, "case_id", "stratum_size"
    )


@job
def sample_hearings_for_review(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of hearings, stratified by month and type, for manual reminder review."""
    return stratified_sample(Database(spark, data_dir).hearings, per_stratum, seed)
