"""Export one denormalized, nested record per case for services that cannot join tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    transform,
)

from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.sources.database import Database, Tables
from docketbell.sources.formats import publish
from docketbell.sources.storage import resolve_output_folder


def nest_cases(tables: Tables) -> DataFrame:
    """Nest `members` and `schedule` arrays in each case. They are not truncated, so each record must fit in a task."""
    party_phones = (
        tables.phones.select("party_id", "phone_number")
        .distinct()
        .groupBy("party_id")
        .agg(_collect_sorted(col("phone_number")).alias("phone_numbers"))
    )
    member = struct(
        "party_id", "connection_type", _coalesce_empty_array("phone_numbers")
    )
    members = join_groups(tables.case_parties, party_phones, ["party_id"], "left")
    members = members.groupBy("case_id").agg(_collect_sorted(member).alias("members"))

    def reorder_fields(hearing: Column) -> Column:
        return struct(
            hearing["hearing_id"].alias("hearing_id"),
            hearing["start_at"].alias("start_at"),
        )

    sorted_hearings = transform(
        _collect_sorted(struct("start_at", "hearing_id")), reorder_fields
    )
    schedules = tables.hearings.groupBy("case_id").agg(
        sorted_hearings.alias("schedule")
    )
    records = tables.cases.join(members, "case_id", "left").join(
        schedules, "case_id", "left"
    )
    return records.select(
        "case_id",
        "case_number",
        _coalesce_empty_array("members"),
        _coalesce_empty_array("schedule"),
    )


@job
def export_case_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON record per case with its parties, phone numbers and hearings, overwriting any previous export."""
    return publish(
        nest_cases(Database(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/case_records",
        "json",
    )


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))


def _coalesce_empty_array(name: str) -> Column:
    return coalesce(name, array()).alias(name)
