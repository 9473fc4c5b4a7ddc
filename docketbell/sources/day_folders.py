"""Read and write results as date-partitioned Parquet tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from docketbell.functions.columns import ColumnOrName
from docketbell.sources import storage


def collect_distinct_dates(df: DataFrame, date_column: ColumnOrName) -> list[date]:
    """Collect a column's distinct dates, sorted. The result size is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(ddl).fields
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table with schema `ddl`, partitioned as `root/<day_column>=<date>`."""

    spark: SparkSession
    root: str
    day_column: str
    ddl: str

    def days(self) -> set[date]:
        return {
            date.fromisoformat(day)
            for day in storage.list_partition_values(
                self.spark, self.root, self.day_column
            )
        }

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for `days` without listing files in the others."""
        if days is None:
            folders = [self.root] if storage.exists(self.spark, self.root) else []
        else:
            folders = [self._folder(day) for day in self.days().intersection(days)]
        if not folders:
            return create_empty_df(self.spark, self.ddl)
        df = (
            self.spark.read.schema(self.ddl)
            .option("basePath", self.root)
            .parquet(*folders)
        )
        return df.select(*StructType.fromDDL(self.ddl).names)

    def replace_all(self, df: DataFrame, *sort_columns: str) -> None:
        """Overwrite the table, preserving row order. `df` must already be sorted by date, then by `sort_columns`."""
        self._write(df.sortWithinPartitions(self.day_column, *sort_columns), "static")

    def replace_days(
        self, df: DataFrame, days: Collection[date], *, gathered: bool = False
    ) -> None:
        """Overwrite the `days` partitions, emptying any with no rows in `df`. `df` must not read from this table.

        Set `gathered` to skip the shuffle when `df` is already clustered by date and so produces few files.
        """
        if existing_days := self.days().intersection(days):
            empty_df = create_empty_df(self.spark, self.ddl).drop(self.day_column)
            for day in existing_days.difference(
                collect_distinct_dates(df, self.day_column)
            ):
                empty_df.write.mode("overwrite").parquet(self._folder(day))
        self._write(
            df if gathered else df.hint("rebalance", self.day_column), "dynamic"
        )

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to a `batch` subpartition of each date. Replaying a batch overwrites its subpartitions."""
        self._write(
            df.hint("rebalance", self.day_column).withColumn("batch", lit(batch_id)),
            "dynamic",
            "batch",
        )

    def _folder(self, day: date) -> str:
        return f"{self.root}/{self.day_column}={day}"

    def _write(
        self, df: DataFrame, overwrite_mode: str, *subpartition_columns: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.day_column, *subpartition_columns).parquet(self.root)
