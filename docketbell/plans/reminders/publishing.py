"""Publish reminder lists as files, for a single day or the whole calendar."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from docketbell.functions.dates import court_today, shift_days
from docketbell.jobs import job
from docketbell.operators.joins import union_by_name
from docketbell.plans.reminders.daily import build_daily_list
from docketbell.plans.reminders.pairing import REMINDER_DDL, build_bulk_reminders
from docketbell.settings import EXTRACT_DATE, LEAD_DAYS
from docketbell.sources import formats, storage
from docketbell.sources.batches import BatchLog
from docketbell.sources.database import DAY_COLUMN, Database, Tables
from docketbell.sources.day_folders import DatePartitionedTable, collect_distinct_dates

DAYS_PER_STEP = 184


def get_published_lists(spark: SparkSession, out_dir: str) -> DatePartitionedTable:
    """Return the table of daily lists under `out_dir`, partitioned by run date."""
    return DatePartitionedTable(
        spark, f"{out_dir}/lists", "as_of", f"as_of date, {REMINDER_DDL}"
    )


def export_reminders(
    reminders: DataFrame, out_dir: str, as_of: date, file_format: str = "parquet"
) -> DataFrame:
    """Write one day's list to `<out_dir>/<format>/as_of=<date>` and read it back.

    Only that date's partition is overwritten. Other dates are preserved, and an empty list clears the existing rows.
    """
    return formats.publish(
        reminders, _get_export_path(out_dir, as_of, file_format), file_format
    )


def read_exported(
    spark: SparkSession, out_dir: str, as_of: date, file_format: str = "parquet"
) -> DataFrame:
    """Read an exported list, raising `FileNotFoundError` if the export did not complete."""
    return formats.read_published(
        spark, _get_export_path(out_dir, as_of, file_format), REMINDER_DDL, file_format
    )


@job
def export_daily_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = EXTRACT_DATE,
    out_dir: str | None = None,
    file_formats: Sequence[str] = formats.FORMATS,
) -> DataFrame:
    """Build one day's list and export it in sending order. Reruns overwrite the files."""
    as_of = as_of or court_today()
    out_dir = storage.resolve_output_folder(spark, out_dir)
    reminders = storage.stage_sorted(build_daily_list(Database(spark, data_dir), as_of))

    def export(file_format: str) -> DataFrame:
        exported = export_reminders(reminders, out_dir, as_of, file_format)
        return exported.select(
            lit(file_format).alias("file_format"), lit(as_of).alias("as_of"), "*"
        )

    return union_by_name(
        storage.run_concurrently(spark, export, dict.fromkeys(file_formats))
    )


def publish_missing_lists(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    days_per_step: int = DAYS_PER_STEP,
    contacts: DataFrame | None = None,
) -> DatePartitionedTable:
    """Publish the list for each run date that is not yet marked complete.

    Dates are processed in batches, with progress checkpointed after each. Smaller batches lose less work on failure,
    but every batch rereads cases and phones unless staged `contacts` are provided.
    """
    published_lists = get_published_lists(spark, out_dir)
    completion_log = BatchLog(spark, f"{out_dir}/completed_dates", "as_of date")
    as_of = shift_days(DAY_COLUMN, -LEAD_DAYS)
    pending_dates = sorted(
        set(collect_distinct_dates(tables.calendar, as_of)).difference(
            collect_distinct_dates(completion_log.read(), "as_of")
        )
    )
    for dates in map(list, batched(pending_dates, days_per_step)):
        published_lists.replace_days(
            build_bulk_reminders(
                tables, tables.calendar.where(as_of.isin(dates)), contacts
            ),
            dates,
        )
        completion_log.append(
            spark.range(1, numPartitions=1).select(explode(lit(dates)).alias("as_of"))
        )
    return published_lists


@job
def backfill_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Backfill the daily lists for every run date in the calendar, skipping completed dates on restart."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    return publish_missing_lists(
        spark, Database(spark, data_dir).snapshot(), out_dir, days_per_step
    ).read()


def _get_export_path(out_dir: str, as_of: date, file_format: str) -> str:
    return f"{out_dir}/{file_format}/as_of={as_of}"
