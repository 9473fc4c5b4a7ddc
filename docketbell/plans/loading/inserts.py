"""Append rows to the stored tables, applying defaults, generating keys and enforcing all constraints.

The jobs load into the database in `out_dir`. Any missing tables are first copied from `data_dir`,
which is never modified.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from docketbell.jobs import job
from docketbell.operators.constraints import conform_to_schema, require_valid
from docketbell.operators.joins import union_by_name
from docketbell.operators.keys import assign_keys, key_high_water_mark
from docketbell.plans.loading.journal import Journal
from docketbell.plans.loading.verdicts import decide_rows
from docketbell.schema import STORED, TABLES
from docketbell.sources.database import Database
from docketbell.sources.storage import run_concurrently, stage

# Journal feed names for the three load modes.
BY_INSERT = "load_rows"
BY_ROW = "load_rows_singly"
AS_PHONE_CORRECTIONS = "phones"

_LOAD_RESULT_SCHEMA = "row_id bigint, batch_id bigint, target_table string, reason string, key_value bigint"


def prior_load_results(database: Database, load_mode: str) -> DataFrame:
    """Return the results already recorded for `load_mode`, plus those of rows that other modes have loaded.

    A row rejected by another mode, possibly only because its batch failed, can still be loaded.
    """
    other_modes = [
        mode for mode in (BY_INSERT, BY_ROW, AS_PHONE_CORRECTIONS) if mode != load_mode
    ]
    loaded = [
        Journal(database, mode).verdicts(_LOAD_RESULT_SCHEMA).where(isnull("reason"))
        for mode in other_modes
    ]
    own_results = (
        Journal(database, load_mode)
        .verdicts(_LOAD_RESULT_SCHEMA)
        .join(union_by_name(loaded), "row_id", "left_anti")
    )
    return union_by_name([own_results, *loaded])


def load_feed(
    source: Database, out_dir: str | None, load_mode: str, group_column: str
) -> DataFrame:
    """Append each `group_column` group whose rows are all valid, quarantine the rest, and return per-row results."""
    database = source.output(out_dir)
    journal = Journal(database, load_mode, source).resumed()
    court = database.backed_by(source)

    # Validation reads from the source for any table that is still being copied.
    def validate_and_copy(rows: DataFrame) -> DataFrame:
        tasks = [
            partial(decide_rows, court, rows, group_column),
            partial(source.working_copy, database.root, STORED),
        ]
        return run_concurrently(source.spark, call, tasks)[0]

    journal.append(
        source.load_rows.join(
            prior_load_results(database, load_mode), "row_id", "left_anti"
        ),
        validate_and_copy,
    )
    return prior_load_results(database, load_mode)


@job
def load_insert_batches(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming insert batch all-or-nothing, as a database would, and return a summary per batch."""
    results = load_feed(Database(spark, data_dir), out_dir, BY_INSERT, "batch_id")
    return results.groupBy("batch_id", "target_table").agg(
        count("*").alias("row_count"),
        count_if(isnull("reason")).alias("loaded_rows"),
        F.min("reason").alias("reason"),
    )


@job
def load_with_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append valid incoming rows and quarantine invalid ones, along with the rows that depend on them.

    Rows that `load_insert_batches` rejected in the same database are revalidated individually.
    """
    results = load_feed(Database(spark, data_dir), out_dir, BY_ROW, "row_id")
    loaded_key = when(isnull("reason"), col("key_value"))
    return results.select(
        "row_id", "target_table", "reason", loaded_key.alias("loaded_key")
    )


def append_query(
    database: Database,
    table: str,
    rows: DataFrame,
    feed: str | None = None,
    row_key: str | None = None,
) -> None:
    """Append a query's rows by column name, like `INSERT ... SELECT`.

    Missing columns take their defaults, and a missing key is generated in the sort order of the other columns. If any
    row violates a constraint, this raises `ConstraintError` and writes nothing.

    If `feed` is given, rows it has already loaded are skipped, so retries and cumulative deliveries add no duplicates.
    Rows are matched on the `row_key` column, which is not stored in the table, or otherwise on all their values.
    """
    spec = TABLES[table]
    journal = Journal(database, feed or "inserts").resumed()
    court = database.snapshot()
    row_key_columns = [row_key] if row_key else []
    input_columns = [column.lower() for column in rows.columns]

    def prepare_and_validate(new_rows: DataFrame) -> DataFrame:
        prepared = conform_to_schema(new_rows, spec, *row_key_columns)
        if spec.key and spec.key not in input_columns:
            prepared = assign_keys(
                prepared,
                spec.key,
                lit(True),
                key_high_water_mark(spec.key, court[table]),
                prepared.columns,
            )
        prepared = stage(prepared)
        require_valid(prepared, spec, parents=court)
        require_valid(court[table].unionByName(prepared.select(*spec.columns)), spec)
        return prepared.withColumns(
            {"target_table": lit(table), "reason": lit(None).cast("string")}
        )

    typed = conform_to_schema(rows, spec, *row_key_columns).select(*input_columns)
    if feed:
        typed = (
            journal.unseen(typed, row_key)
            if row_key
            else typed.exceptAll(journal.verdicts(typed.schema.toDDL()))
        )
    journal.append(typed, prepare_and_validate)


def append_rows(
    database: Database,
    table: str,
    rows: Sequence[Mapping[str, object]],
    feed: str | None = None,
) -> None:
    """Append a few literal rows with identical columns via `append_query`, like `INSERT ... VALUES`."""
    if any(row.keys() != rows[0].keys() for row in rows):
        raise ValueError("All rows of one insert must name the same columns.")
    if rows:
        ddl = ", ".join(
            f"{column} {TABLES[table].columns.get(column.lower(), 'string')}"
            for column in rows[0]
        )
        append_query(
            database,
            table,
            database.spark.createDataFrame(list(map(dict, rows)), ddl),
            feed,
        )
