"""A write-ahead journal for exactly-once writes to multiple tables without transactions.

A load first records the validation result of every row. The tables are then updated from that journal entry alone,
with rows written to load-specific partitions. After an interruption the same entry is replayed, so no row is validated
against its own partial load. Resetting a table invalidates its results, because the load's partition is deleted.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, when

from docketbell.schema import LOAD_TIERS, STORED, TABLES, TableSpec
from docketbell.sources import storage
from docketbell.sources.database import LOAD_COLUMN, Database, Tables
from docketbell.sources.day_folders import create_empty_df

_REFUSED = "refused"
_REVISED_PREFIX = "revised_"

# Write parent tables before their children. Rejected rows have no dependencies and are written with the last tier.
_TABLE_WRITE_ORDER = [
    [spec.name for spec in tier] + [_REFUSED] * (tier is LOAD_TIERS[-1])
    for tier in LOAD_TIERS
]

ValidateFn = Callable[[DataFrame], DataFrame]


class Journal:
    """Write-ahead journal of one feed's loads into a database. Only one load may run on a database at a time.

    `source` provides the initial contents of any table that is updated before it exists in the database.
    """

    def __init__(self, database: Database, feed: str, source: Tables | None = None):
        if not re.fullmatch(r"\w+", feed):
            raise ValueError(
                f"A feed's name may hold only letters, digits and underscores, not {feed!r}."
            )
        self._database = database
        self._feed = feed
        self._source = source
        self._spark = database.spark
        self._root = f"{database.root}/journal"

    def resumed(self) -> "Journal":
        """Replay interrupted loads from any feed and return this journal. Call this before reading the tables."""
        for load_id in self._recorded():
            self._apply(load_id)
        return self

    def retire_all(self) -> None:
        """Invalidate the recorded results of all feeds, including rejections, and abandon any interrupted load."""
        for load_id in self._recorded():
            for marker in ("_APPLIED", "_RETIRED"):
                storage.create_marker(self._spark, f"{self._entry(load_id)}/{marker}")

    def unseen(self, rows: DataFrame, row_key: str) -> DataFrame:
        """Return the rows whose `row_key` has no recorded result in this feed."""
        return rows.join(
            self.verdicts(rows.select(row_key).schema.toDDL()).distinct(),
            row_key,
            "left_anti",
        )

    def append(self, rows: DataFrame, validate: ValidateFn) -> None:
        """Load new rows. `validate` sets each row's `target_table`, its table's columns, and a `reason` if rejected."""
        self._record(rows, validate, "")

    def revise(self, rows: DataFrame, validate: ValidateFn) -> None:
        """Merge rows by primary key. Like `append`, but each accepted row has an `action`: put, delete or skip."""
        self._record(rows, validate, _REVISED_PREFIX)

    def verdicts(self, ddl: str) -> DataFrame:
        """Read this feed's recorded rows with the schema `ddl`, excluding those invalidated by a reset."""
        paths = [
            f"{self._entry(load_id)}/destination={destination}"
            for load_id in self._own_loads()
            if not storage.exists(self._spark, f"{self._entry(load_id)}/_RETIRED")
            for destination in self._destinations(load_id)
            if destination == _REFUSED
            or self._database.has_load(
                destination.removeprefix(_REVISED_PREFIX), load_id
            )
        ]
        return (
            self._spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_empty_df(self._spark, ddl)
        )

    def _record(self, rows: DataFrame, validate: ValidateFn, prefix: str) -> None:
        previous_loads = self._own_loads()
        if previous_loads and rows.isEmpty():
            return
        load_id = f"{self._feed}-{len(previous_loads) + 1}"
        destination = when(
            isnull("reason"), concat(lit(prefix), "target_table")
        ).otherwise(_REFUSED)
        with storage.scratch_scope(self._spark):
            writer = (
                validate(rows)
                .withColumn("destination", destination)
                .write.partitionBy("destination")
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._entry(load_id)
            )
        self._apply(load_id)

    def _apply(self, load_id: str) -> None:
        entry_path = self._entry(load_id)
        if storage.exists(self._spark, f"{entry_path}/_APPLIED"):
            return
        destinations = self._destinations(load_id)
        merge_specs = [
            spec for spec in STORED if _REVISED_PREFIX + spec.name in destinations
        ]
        if self._source is None and not all(
            self._database.has(spec.name) for spec in merge_specs
        ):
            # The first job that needs the missing table will copy it from its source and finish this load.
            return

        def write_destination(destination: str) -> None:
            partition_path = f"{entry_path}/destination={destination}"
            if destination == _REFUSED:
                quarantine_path = f"{self._database.quarantine(_get_feed_name(load_id))}/{LOAD_COLUMN}={load_id}"
                self._spark.read.parquet(partition_path).write.mode(
                    "overwrite"
                ).parquet(quarantine_path)
            else:
                accepted = self._spark.read.schema(TABLES[destination].ddl).parquet(
                    partition_path
                )
                self._database.append(destination, accepted, load_id)

        for tier in _TABLE_WRITE_ORDER:
            storage.run_concurrently(
                self._spark,
                write_destination,
                [name for name in tier if name in destinations],
            )
        for spec in merge_specs:
            self._revise(spec, load_id)
        storage.create_marker(self._spark, f"{entry_path}/_APPLIED")

    def _revise(self, spec: TableSpec, load_id: str) -> None:
        ddl = ", ".join([spec.ddl, *map(" ".join, spec.notes.items()), "action string"])
        changes = self._spark.read.schema(ddl).parquet(
            f"{self._entry(load_id)}/destination={_REVISED_PREFIX}{spec.name}"
        )
        changed_keys = changes.where(col("action") != "skip").select(spec.key)
        upserts = changes.where(col("action") == "put").drop("action")
        if self._database.has(spec.name):
            self._database.remove(spec.name, changed_keys, load_id)
        else:
            # Merge the changes during the initial copy so that the table is written only once.
            unchanged = self._source[spec.name].join(
                changed_keys, spec.key, "left_anti"
            )
            self._database.replace(
                spec.name, unchanged.unionByName(upserts, allowMissingColumns=True)
            )
            upserts = upserts.limit(0)
        self._database.append(spec.name, upserts, load_id)

    def _entry(self, load_id: str) -> str:
        return f"{self._root}/{LOAD_COLUMN}={load_id}"

    def _destinations(self, load_id: str) -> list[str]:
        return storage.list_partition_values(
            self._spark, self._entry(load_id), "destination"
        )

    def _recorded(self) -> list[str]:
        load_ids = storage.list_partition_values(self._spark, self._root, LOAD_COLUMN)
        return [
            load_id
            for load_id in load_ids
            if storage.is_write_complete(self._spark, self._entry(load_id))
        ]

    def _own_loads(self) -> list[str]:
        return [
            load_id
            for load_id in self._recorded()
            if _get_feed_name(load_id) == self._feed
        ]


def _get_feed_name(load_id: str) -> str:
    return load_id.rpartition("-")[0]
