"""Helpers for writing small tables and for comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from docketbell.jobs import Job, plain_sql
from docketbell.schema import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from mappings where missing columns are null."""
    columns = TABLES[name].columns
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in table.select(columns or table.column_names).to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual_rows, expected_rows = (
        Counter(data if isinstance(data, list) else rows(data))
        for data in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, job: Job, data_dir: str) -> int:
    """Assert that column names, types and rows match the job's reference SQL, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(plain_sql(job), data_dir)
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual, expected)
    return actual.num_rows


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def task_loads(spark: SparkSession, *, written: bool = False) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle records read per task, from a dedicated event log.

    Partition coalescing is disabled inside the block, so task size reflects only the key distribution. If `written`
    is true, report shuffle records written instead.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    record_counts = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir, settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield record_counts
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "tasks").open(encoding="utf-8") as lines:
            metrics = [
                json.loads(line).get("Task Metrics")
                for line in lines
                if "SparkListenerTaskEnd" in line
            ]
    direction, metric_name = (
        ("Write", "Shuffle Records Written")
        if written
        else ("Read", "Total Records Read")
    )
    record_counts += [
        task[f"Shuffle {direction} Metrics"][metric_name] for task in metrics if task
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(owner: object, method: str, calls: int) -> Iterator[None]:
    """Inject a crash once `method` has completed `calls` times, and assert that the block fails with it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedCrash("stopped on purpose")
        return result

    with patch.object(owner, method, call_then_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def list_data_files(directory: str | Path) -> set[Path]:
    """List data files recursively. Every write generates new file names, so an unchanged set means no rewrite."""
    return set(Path(directory).rglob("part-*"))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def _normalize_type(dtype: pa.DataType):
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)
