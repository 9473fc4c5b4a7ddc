"""Incrementally written tables. Each batch has its own folder, so replaying it after a failure is idempotent."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from docketbell.operators.joins import semi_join
from docketbell.sources import storage
from docketbell.sources.day_folders import create_empty_df

FOLD_EVERY = 16
NUM_BUCKETS = 16


@dataclass(frozen=True)
class BatchLog:
    """A log with schema `ddl`, stored under `root/batch=<id>` and subpartitioned by any `folder_columns`."""

    spark: SparkSession
    root: str
    ddl: str
    folder_columns: Sequence[str] = ()

    def finished(self, before: int | None = None) -> Iterator[int]:
        """Yield the IDs of committed batches in descending order."""
        for batch_id in sorted(
            map(int, storage.list_partition_values(self.spark, self.root, "batch")),
            reverse=True,
        ):
            if (before is None or batch_id < before) and storage.is_write_complete(
                self.spark, self._folder(batch_id)
            ):
                yield batch_id

    def next_batch(self) -> int:
        return next(self.finished(), -1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*StructType.fromDDL(self.ddl).names).write.partitionBy(
            *self.folder_columns
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id)
        )

    def append(self, df: DataFrame) -> None:
        self.write(df, self.next_batch())

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [
            self._folder(batch_id)
            for batch_id in (self.finished() if batch_ids is None else batch_ids)
        ]
        if not folders:
            return create_empty_df(self.spark, self.ddl)
        df = (
            self.spark.read.schema(self.ddl)
            .option("basePath", self.root)
            .parquet(*folders)
        )
        return df.select(*StructType.fromDDL(self.ddl).names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by streaming micro-batches numbered from 0.

    A batch writes only changed rows, and reads merge those changes with an immutable base snapshot.
    Every 16th batch also compacts the previous 15, every 256th the previous 255, and so on, so both the number of
    folders to read and the write amplification grow only logarithmically with the number of batches.

    Changes are hash-bucketed by the `found_by` columns, which default to all keys. Passing lookup values as `of`
    scans only their buckets and filters out all other rows before versions are compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ddl: str,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._found_by = list(found_by or keys)
        self._base = BatchLog(spark, f"{root}/base", ddl)
        change_ddl = f"{ddl}, deleted boolean, version bigint, bucket int"
        self._changes = BatchLog(spark, f"{root}/changes", change_ddl, ["bucket"])

    def start_from(self, df: DataFrame) -> None:
        """Write `df` as the base snapshot, unless the table already has one."""
        if self._base.next_batch() == 0:
            self._base.append(df)

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | bool = False
    ) -> None:
        """Upsert `df` by key, writing tombstones for rows where `deleted` is true."""
        version = lit(batch_id).cast("bigint")
        changes = df.withColumns(
            {"deleted": lit(deleted), "version": version, "bucket": self._bucket()}
        )
        if batches_to_compact := _get_covering_batches(
            range(batch_id + 1 - _get_batch_span(batch_id), batch_id)
        ):
            previous_changes = self._changes.read(batches_to_compact)
            changes = self._newest(
                changes.select(*previous_changes.columns).unionByName(previous_changes)
            )
        self._changes.write(changes.hint("rebalance", "bucket"), batch_id)

    def read(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or the state before batch `before`, even if that batch has already been written."""
        base = self._base.read()
        changes = self.changes(before, of)
        if of is not None:
            base = semi_join(base, of, self._found_by)
        unchanged = base.join(changes, self._keys, "left_anti").select(*base.columns)
        return unchanged.unionByName(changes.where(~col("deleted")).drop("deleted"))

    def changes(
        self, before: int | None = None, of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key in the change log, with a `deleted` flag."""
        batch_ids = _get_covering_batches(
            range(self._changes.next_batch() if before is None else before)
        )
        changes = self._changes.read(batch_ids)
        if batch_ids and of is not None:
            buckets = [
                bucket for (bucket,) in of.select(self._bucket()).distinct().collect()
            ]
            changes = semi_join(
                changes.where(col("bucket").isin(buckets)), of, self._found_by
            )
        return (self._newest(changes) if len(batch_ids) > 1 else changes).drop(
            "version", "bucket"
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._found_by), lit(NUM_BUCKETS)).cast("int")

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_values = max_by(struct(*changes.drop(*self._keys).columns), "version")
        return (
            changes.groupBy(*self._keys)
            .agg(latest_values.alias("newest"))
            .select(*self._keys, "newest.*")
        )


def _get_batch_span(batch_id: int) -> int:
    """Return how many consecutive batches, ending with this one, are compacted into its folder."""
    span = 1
    while (batch_id + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span


def _get_covering_batches(batch_ids: range) -> list[int]:
    """Return the IDs of the batches whose folders together cover `batch_ids`."""
    covering_ids, batch_id = [], batch_ids.stop - 1
    while batch_id in batch_ids:
        covering_ids.append(batch_id)
        batch_id -= _get_batch_span(batch_id)
    return covering_ids
