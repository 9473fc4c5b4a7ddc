"""Read and write the court's tables, each stored as a `<name>.parquet` file or folder.

`Database` uses the same layout for reads and writes, so one job's output folder can be used as the next
job's input.
"""

from collections.abc import Callable, Iterable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, concat_ws, lit

from docketbell.functions.dates import date_of
from docketbell.schema import HEARINGS, TABLES, TableSpec
from docketbell.settings import STREAM_BATCH_BYTES
from docketbell.sources import storage

LOAD_COLUMN = "load_id"
DAY_COLUMN = "hearing_date"

_INITIAL_LOAD_ID = "initial"


class Tables:
    """Access to the court's tables by name (`court.cases` or `court["cases"]`), backed by any DataFrame source."""

    def __init__(self, scan: Callable[[str], DataFrame]):
        self._scan = scan

    def __getitem__(self, name: str) -> DataFrame:
        return self._scan(name).select(*TABLES[name].columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    @property
    def calendar(self) -> DataFrame:
        """The hearings with a `hearing_date` column, which allows partition pruning on date-partitioned sources."""
        hearings = self._scan(HEARINGS.name)
        hearing_date = (
            col(DAY_COLUMN) if DAY_COLUMN in hearings.columns else date_of("start_at")
        )
        return hearings.select(*HEARINGS.columns, hearing_date.alias(DAY_COLUMN))

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a view with the given tables overridden, for example by a calendar that a stream maintains."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self._scan(name)
        )

    def snapshot(self) -> "Tables":
        """Return a view that opens each table once, so a long job lists files once and gets repeatable reads."""
        return Tables(cache(self._scan))

    def keys_of(self, name: str, alias: str) -> DataFrame:
        """Select a table's key column as `alias`."""
        return self[name].select(col(TABLES[name].key).alias(alias))

    def listing(self, *names: str) -> DataFrame:
        """Union the given tables, adding `table_name` and `row_key` and filling missing columns with null."""
        labelled_dfs = (
            self[name].select(
                lit(name).alias("table_name"),
                col(TABLES[name].key).alias("row_key"),
                "*",
            )
            for name in names
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
        )


class Database(Tables):
    """Tables stored under a root folder. Each is partitioned by load ID, and hearings also by date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(self.scan)
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def quarantine(self, feed: str) -> str:
        """Return the folder for a feed's rejected rows."""
        return f"{self.root}/quarantine/{feed}"

    def scan(self, name: str, **extra_columns: str) -> DataFrame:
        """Read a table with its declared schema, followed by any extra columns and its partition columns."""
        columns = [
            TABLES[name].ddl,
            *(f"{column} {sql_type}" for column, sql_type in extra_columns.items()),
        ]
        return self.spark.read.schema(", ".join(columns)).parquet(self.path(name))

    def noted(self, name: str) -> DataFrame:
        """Read a table with its revision note columns, which are null for unrevised rows."""
        spec = TABLES[name]
        return self.scan(name, **spec.notes).select(*spec.columns, *spec.notes)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema, limiting the size of each micro-batch."""
        if not storage.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"There is no table at {self.path(name)}.")
        reader = self.spark.readStream.schema(TABLES[name].ddl).option(
            "recursiveFileLookup", True
        )
        reader = reader.option(
            "maxBytesPerTrigger", self.spark.conf.get(STREAM_BATCH_BYTES, str(16 << 30))
        )
        # The file source requires a folder or a glob; the braces make this a glob, so single-file tables work too.
        return reader.parquet(self.path(f"{{{name}}}"))

    def present(self, specs: Iterable[TableSpec]) -> list[TableSpec]:
        """Return the specs whose tables exist in this database; an extract may omit some tables."""
        return [
            spec for spec in specs if storage.exists(self.spark, self.path(spec.name))
        ]

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written to this database."""
        return storage.is_write_complete(self.spark, self.path(name))

    def has_load(self, name: str, load_id: str) -> bool:
        return storage.exists(self.spark, f"{self.path(name)}/{LOAD_COLUMN}={load_id}")

    def backed_by(self, fallback: Tables) -> Tables:
        """Return a snapshot of this database's current tables, reading any missing ones from `fallback`."""
        existing_tables = {name for name in TABLES if self.has(name)}
        return Tables(
            lambda name: self.scan(name) if name in existing_tables else fallback[name]
        ).snapshot()

    def require_no_loads(self, names: Iterable[str]) -> None:
        """Raise if any of the tables has appended or revised rows that an overwrite would lose."""
        for name in names:
            if set(
                storage.list_partition_values(self.spark, self.path(name), LOAD_COLUMN)
            ) - {_INITIAL_LOAD_ID}:
                raise ValueError(
                    f"{self.path(name)} holds loaded rows; choose another output folder."
                )

    def replace(self, name: str, df: DataFrame, *, discard_loads: bool = False) -> None:
        """Overwrite the table with `df`. Raise if it has incremental loads, unless `discard_loads` is set."""
        if not discard_loads:
            self.require_no_loads([name])
        self._write(
            name,
            df.withColumn(LOAD_COLUMN, lit(_INITIAL_LOAD_ID)),
            self.path(name),
            LOAD_COLUMN,
        )

    def append(self, name: str, df: DataFrame, load_id: str) -> None:
        """Append rows by column name. Reusing a `load_id` overwrites that load, so retries are idempotent."""
        columns = [
            *TABLES[name].columns,
            *(note for note in TABLES[name].notes if note in df.columns),
        ]
        self._write(
            name, df.select(*columns), f"{self.path(name)}/{LOAD_COLUMN}={load_id}"
        )

    def remove(self, name: str, keys: DataFrame, load_id: str) -> None:
        """Delete rows matching `keys`, which must be distinct, from earlier loads, rewriting only affected partitions.

        Those partitions are first copied to a staging folder, so that a retry after a failure can finish the delete.
        """
        spec = TABLES[name]
        staging_path = f"{self.root}/drafts/{name}/{load_id}"
        partition_columns = {LOAD_COLUMN: "string"} | (
            {DAY_COLUMN: "date"} if spec is HEARINGS else {}
        )
        existing = self.scan(name, **spec.notes, **partition_columns).where(
            col(LOAD_COLUMN) != load_id
        )
        affected_partitions = (
            existing.join(keys, spec.key, "left_semi")
            .select(*partition_columns)
            .distinct()
        )
        flagged = existing.join(
            keys.withColumn("gone", lit(True)), spec.key, "left"
        ).fillna({"gone": False})
        if not storage.is_write_complete(self.spark, staging_path):
            # Safe to collect: one row per partition is no more than the file listing already on the driver.
            folders = [
                "/".join(map(str, partition))
                for partition in affected_partitions.collect()
            ]
            flagged.where(concat_ws("/", *partition_columns).isin(folders)).write.mode(
                "overwrite"
            ).parquet(staging_path)

        staged = self.spark.read.schema(flagged.schema).parquet(staging_path)
        for partition in (
            staged.groupBy(*partition_columns)
            .agg(bool_and("gone").alias("emptied"))
            .where("emptied")
            .collect()
        ):
            folder = "/".join(
                [
                    self.path(name),
                    *(f"{column}={partition[column]}" for column in partition_columns),
                ]
            )
            staged.select(*spec.columns).limit(0).write.mode("overwrite").parquet(
                folder
            )
        self._write(
            name,
            staged.where(~col("gone")).drop("gone"),
            self.path(name),
            LOAD_COLUMN,
            mode="dynamic",
        )
        self.spark.range(0).write.mode("overwrite").parquet(staging_path)

    def output(self, out_dir: str | None) -> "Database":
        """Return the output database for a job that reads from this one."""
        return Database(
            self.spark, storage.resolve_output_folder(self.spark, out_dir, self.root)
        )

    def working_copy(
        self, out_dir: str | None, specs: Iterable[TableSpec]
    ) -> "Database":
        """Return the database in `out_dir` after copying in any of the given tables that it is missing."""
        target_db = self.output(out_dir)
        missing = [
            spec.name for spec in self.present(specs) if not target_db.has(spec.name)
        ]
        storage.run_concurrently(
            self.spark, lambda name: target_db.replace(name, self[name]), missing
        )
        return target_db

    @staticmethod
    def _write(
        name: str,
        df: DataFrame,
        folder: str,
        *partition_columns: str,
        mode: str = "static",
    ) -> None:
        if name == HEARINGS.name:
            # Rebalance by date to avoid small files and to split skewed dates across tasks.
            df = df.withColumn(DAY_COLUMN, date_of("start_at")).hint(
                "rebalance", DAY_COLUMN
            )
            partition_columns += (DAY_COLUMN,)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(*partition_columns).parquet(folder)
