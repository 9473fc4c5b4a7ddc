"""Streaming validation and staging of incoming rows."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from docketbell.jobs import job
from docketbell.operators.joins import join_groups, union_by_name
from docketbell.plans.loading import incoming
from docketbell.plans.loading.incoming import PARENT_KEY, TABLE_KEY
from docketbell.schema import LOAD_ROWS, LOADABLE
from docketbell.sources.batches import BatchLog, KeyedTable
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import resolve_output_folder, run_concurrently, stage
from docketbell.streaming.runner import run_stream

_PARENT_DDL = "parent_table string, parent_key bigint"


class StagingArea:
    """Storage for each table's staged rows, quarantined rows, and pending rows with a missing parent.

    A pending row is keyed by one of its missing parents and is rechecked only when that parent arrives.
    """

    def __init__(self, spark: SparkSession, tables: Tables, folder: str):
        self._spark = spark
        self._court = tables
        self.staged = {
            spec.name: BatchLog(
                spark,
                f"{folder}/staged/{spec.name}",
                f"row_id bigint, batch_id bigint, {spec.ddl}",
            )
            for spec in LOADABLE
        }
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{LOAD_ROWS.ddl}, reason string"
        )
        self._arrived_keys = KeyedTable(
            spark, f"{folder}/keys", _PARENT_DDL, PARENT_KEY
        )
        self._waiting = KeyedTable(
            spark,
            f"{folder}/waiting",
            f"{_PARENT_DDL}, {LOAD_ROWS.ddl}",
            [*PARENT_KEY, "row_id"],
            found_by=PARENT_KEY,
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage, quarantine or defer each row in a batch, and recheck pending rows whose parents it contains."""
        validated = stage(
            batch_df.withColumn("reason", incoming.row_rejection_reason()), self._spark
        )
        parent_keys = incoming.supplied_keys(
            validated.where(incoming.targets_any_table(*incoming.PARENT_TABLES))
        )
        parent_keys = stage(parent_keys.select(*TABLE_KEY).distinct().toDF(*PARENT_KEY))
        self._arrived_keys.upsert(parent_keys, batch_id)

        retry_rows = stage(self._waiting.read(before=batch_id, of=parent_keys))
        valid_rows = incoming.fill_defaults(validated.where(isnull("reason"))).drop(
            "reason"
        )
        candidates = retry_rows.drop(*PARENT_KEY).unionByName(valid_rows)
        checked = stage(
            candidates.join(
                self._first_missing_parents(candidates, batch_id), "row_id", "left"
            )
        )

        ready = checked.where(isnull("parent_key"))
        pending = checked.dropna(subset=["parent_key"])
        pending_updates = retry_rows.withColumn("left", lit(True)).unionByName(
            pending.withColumn("left", lit(False))
        )
        writes = [
            *[
                partial(
                    self.staged[spec.name].write,
                    ready.where(incoming.targets_any_table(spec)),
                    batch_id,
                )
                for spec in LOADABLE
            ],
            partial(
                self.quarantine.write, validated.dropna(subset=["reason"]), batch_id
            ),
            partial(self._waiting.upsert, pending_updates, batch_id, col("left")),
        ]
        run_concurrently(self._spark, call, writes)

    def outcomes(self) -> DataFrame:
        """Return the current outcome of each received row: `staged`, `waiting` or its rejection reason."""
        outcome_dfs = [
            log.read().select("row_id", lit(name), lit("staged"))
            for name, log in self.staged.items()
        ]
        outcome_dfs.append(
            self._waiting.read().select("row_id", "target_table", lit("waiting"))
        )
        outcome_dfs.append(
            self.quarantine.read().select("row_id", "target_table", "reason")
        )
        return union_by_name(
            df.toDF("row_id", "target_table", "outcome") for df in outcome_dfs
        )

    def _first_missing_parents(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return each row's first missing parent, if any: one neither stored nor received as of this batch."""
        references = incoming.explode_keys(df, "row_id").where(~col("supplied"))
        referenced_keys = stage(references.select(*PARENT_KEY).distinct())
        stored_keys = incoming.stored_keys(self._court, incoming.PARENT_TABLES).toDF(
            *PARENT_KEY
        )
        arrived_keys = self._arrived_keys.read(before=batch_id + 1, of=referenced_keys)
        missing_keys = referenced_keys.join(
            stored_keys.join(referenced_keys, PARENT_KEY, "left_semi").union(
                arrived_keys
            ),
            PARENT_KEY,
            "left_anti",
        )
        first_parent = F.min(struct(*PARENT_KEY)).alias("parent")
        return (
            join_groups(references, missing_keys, PARENT_KEY)
            .groupBy("row_id")
            .agg(first_parent)
            .select("row_id", "parent.*")
        )


@job
def stream_load_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming rows and stage them by table, deferring child rows until their parents arrive."""
    db = Database(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/staging"
    staging_area = StagingArea(spark, db, folder)
    run_stream(db.stream("load_rows"), folder, staging_area.take)
    return staging_area.outcomes()
