from contextlib import closing
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql.functions import isnull, lit
from docketbell.sources import batches, formats, storage
from docketbell.sources.database import Database
from docketbell.sources.day_folders import DatePartitionedTable
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, list_data_files, rows, task_loads


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_file_formats_round_trip(spark, out_dir, file_format):
    texts = [None, *EDGE_CASE_TEXTS, '""', "\r", "a\0b", "#", "\ufeff", "\u2028"]
    expected = [
        (text, datetime(2024, 3, 10, 2, 30, 0, i), date(1500, 1, 1 + i), text)
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        expected, "a string, at timestamp_ntz, day date, z string"
    )
    assert_same_rows(formats.publish(df, out_dir, file_format), expected)


def test_scratch_scope_deletes_staged_files_on_exit(spark):
    with storage.scratch_scope(spark):
        staged_dfs = storage.run_concurrently(
            spark, lambda size: storage.stage(spark.range(size)), [3, 5]
        )
        assert [df.count() for df in staged_dfs] == [3, 5]
        files = [
            Path(urlparse(uri).path) for df in staged_dfs for uri in df.inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert all(
        file.is_relative_to(urlparse(storage.get_shared_folder(spark)).path)
        for file in files
    )


def test_scratch_scope_deletes_checkpoints_on_exit(spark):
    storage.get_shared_folder(spark)
    checkpoint_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    files_before = list_data_files(checkpoint_dir)
    with storage.scratch_scope(spark):
        assert (
            storage.stage_sorted(spark.range(3)).count() == 3
            and list_data_files(checkpoint_dir) > files_before
        )
    assert list_data_files(checkpoint_dir) == files_before


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_output_dir_must_differ_from_input_dir(spark, scenario_dir):
    with pytest.raises(ValueError, match="must differ"):
        Database(spark, scenario_dir).output(f"file://{scenario_dir}/")


def test_rejects_output_dir_with_unrelated_files(spark, scenario_dir, out_dir):
    assert storage.resolve_output_folder(
        spark, out_dir
    ) == storage.resolve_output_folder(spark, out_dir)
    with pytest.raises(ValueError, match="holds other files"):
        storage.resolve_output_folder(spark, scenario_dir)


def test_streaming_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Database(spark, out_dir).stream("hearings")


def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    spark, out_dir
):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    table = DatePartitionedTable(spark, out_dir, "day", "day date, n int")
    table.replace_all(
        spark.createDataFrame([(day1, 1), (day2, 2), (day3, 3)], table.ddl)
    )
    unaffected_files = list_data_files(f"{out_dir}/day={day3}")
    table.replace_days(spark.createDataFrame([(day1, 10)], table.ddl), [day1, day2])
    assert_same_rows(table.read(), [(day1, 10), (day3, 3)])
    assert list_data_files(f"{out_dir}/day={day3}") == unaffected_files


def test_keyed_table_handles_replays_compaction_and_uncommitted_batches(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    table = batches.KeyedTable(spark, out_dir, "k int, v int", ["k"])
    table.start_from(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "k int, v int"))
    changes = {
        0: [(1, 10), (4, 4)],
        1: [(2, None)],
        2: [(1, 11)],
        3: [(4, None), (2, 20)],
        4: [(3, 30)],
    }
    for batch_id in (0, 1, 1, 2, 2, 3, 3, 4):
        table.upsert(
            spark.createDataFrame(changes[batch_id], "k int, v int"),
            batch_id,
            isnull("v"),
        )
    (Path(out_dir) / "changes/batch=4/_SUCCESS").unlink()
    assert {Path(file).parents[1].name for file in table.changes().inputFiles()} == {
        "batch=3"
    }
    assert dict(rows(table.read(before=3))) == {1: 11, 3: 3, 4: 4}
    assert dict(rows(table.read())) == {1: 11, 2: 20, 3: 3}
    assert dict(rows(table.read(before=2))) == {1: 10, 3: 3, 4: 4}


def test_key_lookup_prunes_buckets_and_aggregates_only_matching_versions(
    spark, out_dir
):
    table = batches.KeyedTable(spark, out_dir, "id bigint, v int", ["id"])
    for batch_id in range(4):
        table.upsert(spark.range(2000).withColumn("v", lit(batch_id)), batch_id)
    table.upsert(spark.range(1).withColumn("v", lit(4)), 4)
    (bucket_file,) = list_data_files(f"{out_dir}/changes/batch=4")
    for file in list_data_files(out_dir):
        if file.parent.name != bucket_file.parent.name:
            file.write_bytes(b"spoiled on purpose")
    with task_loads(spark) as rows_per_task:
        assert rows(table.read(of=spark.range(1))) == [(0, 4)]
    assert sum(rows_per_task) < 20


@pytest.fixture(scope="module")
def court_database(spark):
    """Create an in-memory Derby database with the court's source schema and dense keys plus two extreme outliers."""
    url = f"jdbc:derby:memory:{uuid4().hex}"
    keys = [-(2**63), *range(200), 2**63 - 1]
    values = ", ".join(
        f"({key}, 1, 2, 3, '2023-11-05 01:30:00.000123')" for key in keys
    )
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for statement in (
            "CREATE TABLE dbo.tblCaseEvent "
            "(CaseEventID BIGINT, CaseID INT, EventID INT, CaseEventTypeID INT, CaseStartDateTime TIMESTAMP)",
            "CREATE TABLE dbo.tblParty (PartyID INT, FirstName VARCHAR(9), LastName VARCHAR(9))",
            f"INSERT INTO dbo.tblCaseEvent VALUES {values}",
        ):
            connection.createStatement().execute(statement)
    return url, [(key, 1, 2, 3, datetime(2023, 11, 5, 1, 30, 0, 123)) for key in keys]
