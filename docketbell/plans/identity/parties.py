"""Find and merge duplicate party records using deterministic matching rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from docketbell.functions.names import name_key, names_someone
from docketbell.jobs import job
from docketbell.operators.components import connected_components, star_links
from docketbell.operators.constraints import require_valid
from docketbell.operators.joins import join_groups
from docketbell.plans.reminders.recipients import (
    filter_dialable_phones,
    count_hearings_per_recipient,
    get_textable_numbers,
)
from docketbell.schema import CASE_PARTIES, TABLES
from docketbell.sources.database import Database, Tables
from docketbell.sources.formats import publish
from docketbell.sources.storage import scratch_scope, run_concurrently, stage


def linked_parties(tables: Tables) -> DataFrame:
    """Return parties that match another party on name and phone number, with `group_id` and `group_size`."""
    named = tables.parties.select("party_id", name_key().alias("name")).where(
        names_someone(col("name"))
    )
    match_keys = stage(
        filter_dialable_phones(tables.phones)
        .select("party_id", "e164")
        .distinct()
        .join(named, "party_id")
    )
    return connected_components(
        star_links(match_keys, ["name", "e164"], "party_id")
    ).withColumnRenamed("node", "party_id")


def group_parties(tables: Tables) -> DataFrame:
    """Label each party with its duplicate group's lowest id and size. Unmatched parties form singleton groups."""
    grouped = tables.parties.select("party_id").join(
        linked_parties(tables), "party_id", "left"
    )
    return grouped.withColumn("group_id", coalesce("group_id", "party_id")).fillna(
        {"group_size": 1}
    )


@job
def duplicate_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every party to a duplicate group by matching transitively on name and phone number."""
    return group_parties(Database(spark, data_dir))


def find_fallback_numbers(tables: Tables) -> DataFrame:
    """Return unreachable recipients with their hearing count, a fallback number and its source party (`holder_id`)."""
    groups = stage(linked_parties(tables))
    numbers = stage(get_textable_numbers(tables.phones))
    # The newest record (highest party id) is the most likely to have a current number.
    latest_number = F.max(struct(col("party_id").alias("holder_id"), "e164"))
    fallbacks = (
        groups.join(numbers, "party_id")
        .groupBy("group_id")
        .agg(latest_number.alias("offer"))
    )
    reachable = numbers.select("party_id").distinct()
    unreachable = groups.join(reachable, "party_id", "left_anti").join(
        count_hearings_per_recipient(tables), "party_id"
    )
    return join_groups(unreachable, fallbacks, ["group_id"]).select(
        "party_id", "hearing_count", "offer.*"
    )


@job
def numbers_from_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipients without a usable mobile number, with a fallback from their newest duplicate that has one."""
    return find_fallback_numbers(Database(spark, data_dir))


def remap_party_ids(tables: Tables, survivor_map: DataFrame) -> dict[str, DataFrame]:
    """Return the party-related tables with each `party_id` in `survivor_map` merged into its `survivor_id`."""

    def remap_foreign_key(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(
            survivor_map.withColumnRenamed("party_id", column), column, "left"
        )
        return joined.withColumn(column, coalesce("survivor_id", column)).select(
            *df.columns
        )

    case_parties = (
        remap_foreign_key(tables.case_parties, "party_id")
        .groupBy(*CASE_PARTIES.unique)
        .agg(
            F.min("case_party_id").alias("case_party_id"),
            min_by("connection_type", "case_party_id").alias("connection_type"),
        )
    )
    return {
        "parties": tables.parties.join(survivor_map, "party_id", "left_anti"),
        "cases": remap_foreign_key(tables.cases, "first_defendant_id"),
        "case_parties": stage(case_parties.select(*CASE_PARTIES.columns)),
        "phones": remap_foreign_key(tables.phones, "party_id"),
    }


@job
def merge_duplicate_parties(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate parties into the record with the lowest id, and return the updated `case_parties` rows.

    Writes the id mapping, then validates key and uniqueness constraints before writing the four remapped tables.
    """
    source = Database(spark, data_dir)
    target = source.output(out_dir)
    with scratch_scope(spark):
        duplicates = linked_parties(source).where(col("party_id") != col("group_id"))
        survivor_map = duplicates.select(
            "party_id", col("group_id").alias("survivor_id")
        )
        remapped_tables = remap_party_ids(
            source, publish(survivor_map, f"{target.root}/party_map")
        )
        target.require_no_loads(remapped_tables)
        run_concurrently(
            spark,
            lambda name: require_valid(remapped_tables[name], TABLES[name]),
            remapped_tables,
        )
        run_concurrently(
            spark,
            lambda name: target.replace(name, remapped_tables[name]),
            remapped_tables,
        )
    is_first = (
        col("party_id")
        .eqNullSafe(col("first_defendant_id"))
        .alias("is_first_defendant")
    )
    return target.case_parties.join(target.cases, "case_id", "left").select(
        *CASE_PARTIES.columns, is_first
    )
