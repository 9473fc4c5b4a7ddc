"""Keep a persistent database up to date with incremental loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.plans.changes.edits import merge_hearing_changes
from docketbell.plans.loading.incoming import targets_any_table
from docketbell.plans.loading.inserts import (
    AS_PHONE_CORRECTIONS,
    BY_ROW,
    load_feed,
    prior_load_results,
)
from docketbell.plans.loading.journal import Journal
from docketbell.plans.loading.phones import decide_phone_rows, validate_phone_rows
from docketbell.schema import PHONES, STORED
from docketbell.sources.catalog import register_source_names
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import run_concurrently


def reset_database(court: Tables, database: Database) -> None:
    """Overwrite the stored tables from `court` and invalidate all load history. An interrupted reset must be rerun."""
    Journal(database, BY_ROW).retire_all()
    table_names = [spec.name for spec in STORED]
    run_concurrently(
        database.spark,
        lambda name: database.replace(name, court[name], discard_loads=True),
        table_names,
    )


def upsert_phones(database: Database, load_rows: DataFrame) -> None:
    """Upsert the latest row for each supplied `phone_id` that is complete and references an existing party.

    Rows older than the last one applied to an entry are ignored. Rows with an unknown party are not journalled, so
    they can be applied if they are redelivered after the party has been loaded.
    """
    journal = Journal(database, AS_PHONE_CORRECTIONS).resumed()
    court = database.snapshot()
    loaded = prior_load_results(database, AS_PHONE_CORRECTIONS).where(
        targets_any_table(PHONES) & isnull("reason")
    )
    latest = loaded.groupBy(col("key_value").alias(PHONES.key)).agg(
        F.max("row_id").alias("applied")
    )
    keyed = join_groups(
        load_rows.where(targets_any_table(PHONES)).dropna(subset=[PHONES.key]),
        latest,
        [PHONES.key],
        "left",
    )
    newer_rows = keyed.where(isnull("applied") | (col("row_id") > col("applied"))).drop(
        "applied"
    )
    valid_rows = (
        validate_phone_rows(court, newer_rows).where(isnull("reason")).drop("reason")
    )
    journal.revise(valid_rows, partial(decide_phone_rows, court))


@job
def maintain_court_database(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    reset: bool = False
) -> DataFrame:
    """Incrementally load the database in `out_dir`, register it for SQL, and return the rows of its loadable tables.

    The stored tables are copied from `data_dir` on the first run and on `reset`; otherwise only the feeds are read.
    Incoming rows are validated individually and loaded, then calendar edits are merged, and finally phone rows are
    upserted by key, even if the load rejected them. Each step is journalled, so a rerun only completes pending work.

    The session exposes the current rows as `dbo.tblCase` and so on. Filtering on `CaseStartDate` prunes partitions.
    """
    source = Database(spark, data_dir)
    database = source.output(out_dir)
    if reset:
        reset_database(source, database)
    load_feed(source, database.root, BY_ROW, "row_id")
    merge_hearing_changes(spark, data_dir, out_dir=database.root)
    upsert_phones(database, source.load_rows)
    register_source_names(database)
    return database.listing(
        "parties", "sessions", "cases", "case_parties", "phones", "hearings"
    )
