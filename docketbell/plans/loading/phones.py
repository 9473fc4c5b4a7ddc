"""Validate and upsert phone records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from docketbell.functions.columns import first_match
from docketbell.jobs import job
from docketbell.operators.constraints import flag_orphans
from docketbell.operators.keys import assign_keys, key_high_water_mark
from docketbell.plans.loading import incoming
from docketbell.plans.loading.inserts import AS_PHONE_CORRECTIONS, prior_load_results
from docketbell.plans.loading.journal import Journal
from docketbell.schema import PHONES
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage

_VALUE_COLUMNS = [column for column in PHONES.columns if column != PHONES.key]


def validate_phone_rows(court: Tables, rows: DataFrame) -> DataFrame:
    """Add a rejection `reason` to incoming phone rows, null for valid rows."""
    reason = coalesce(
        incoming.row_rejection_reason(), when(col("orphaned"), "foreign_key")
    )
    return flag_orphans(rows, PHONES, court, "orphaned").select(
        *rows.columns, reason.alias("reason")
    )


def decide_phone_rows(court: Tables, rows: DataFrame) -> DataFrame:
    """Assign keys and a merge `action` to phone rows. The latest valid row per key is upserted if new or changed."""
    validated = stage(validate_phone_rows(court, rows))
    is_valid = isnull("reason")
    high_water = key_high_water_mark("phone_id", court.phones, validated)
    keyed = stage(
        assign_keys(
            validated, "phone_id", is_valid & isnull("phone_id"), high_water, ["row_id"]
        )
    )

    stored = court.phones.select("phone_id", struct(*_VALUE_COLUMNS).alias("stored"))
    latest = (
        keyed.where(is_valid)
        .groupBy("phone_id")
        .agg(F.max("row_id").alias("row_id"), lit(True).alias("wins"))
    )
    joined = keyed.join(
        latest.join(stored, "phone_id", "left").drop("phone_id"), "row_id", "left"
    )
    change_type = first_match(
        {
            "inserted": isnull("stored"),
            "updated": col("stored") != struct(*_VALUE_COLUMNS),
        }
    )
    results = joined.select(
        *keyed.columns, when(col("wins"), change_type).alias("outcome")
    )
    action = when(isnull("outcome"), "skip").otherwise("put")
    return results.withColumns({"action": action, "key_value": col("phone_id")})


@job
def upsert_phones(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert phone records into the database in `out_dir` and quarantine invalid rows.

    Returns the full phone table. Each incoming row is applied exactly once, so a restart creates no duplicates.
    """
    source = Database(spark, data_dir)
    database = source.output(out_dir)
    journal = Journal(database, AS_PHONE_CORRECTIONS, source).resumed()
    rows = source.load_rows.where(incoming.targets_any_table(PHONES))
    new_rows = rows.join(
        prior_load_results(database, AS_PHONE_CORRECTIONS), "row_id", "left_anti"
    )
    journal.revise(new_rows, partial(decide_phone_rows, database.backed_by(source)))
    return (
        source.working_copy(database.root, [PHONES])
        .noted("phones")
        .fillna({"outcome": "unchanged"})
    )
