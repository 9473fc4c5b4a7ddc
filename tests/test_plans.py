"""Test the physical plan properties that jobs need in order to scale."""

import re
from datetime import UTC, timedelta
from threading import Timer

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from docketbell.jobs import all_jobs
from docketbell.operators import ordering
from docketbell.operators.joins import join_groups
from docketbell.plans.reminders.daily import hearing_reminders, verify_reminder_counts
from docketbell.settings import HOT_GROUP_ROWS, TASK_ROWS
from tests.scenarios import TODAY, at, make_scenario_tables
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    rows,
    settings,
    task_loads,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write heavily skewed synthetic tables.

    One party has all cases, hearings and phones, all parties share a name, and all messages use one phone number.
    """
    keys = range(1, 100_001)
    start_times = {key: at(7, "09:00") + timedelta(milliseconds=key) for key in keys}
    event_times = {
        key: (time - timedelta(7)).replace(tzinfo=UTC)
        for key, time in start_times.items()
    }
    skewed_tables = {
        "parties": [(key, "Patricia", "Person") for key in keys],
        "cases": [(key, str(key), 1, "CRIMINAL", None) for key in keys],
        "case_parties": [(key, key, 1, "DEFENDANT") for key in keys],
        "phones": [(key, 1, ["CELL", "Cell"][key % 2], f"290{key:07}") for key in keys],
        "hearings": [(key, key, 1 + key % 2, 1, start_times[key]) for key in keys],
        "message_events": [
            (
                key,
                key,
                ["queued", "reply"][key % 2],
                "+12900000002",
                event_times[key],
                event_times[key],
                key,
                key,
                *[None] * 3,
            )
            for key in keys
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **make_scenario_tables() | skewed_tables
    )


def write_skewed_calendar(data_dir, cases):
    """Write synthetic tables with 6000 hearings over three days, one reminder each, and one cancellation per day."""
    noon = at(0, "12:00").replace(tzinfo=UTC)
    skewed_tables = {
        "cases": [(key, str(key), key, "CRIMINAL", None) for key in range(cases)],
        "case_parties": [(key, key, key, "DEFENDANT") for key in range(cases)],
        "phones": [(key, key, "CELL", f"290{key:07}") for key in range(cases)],
        "hearings": [
            (n, n % cases, 1, 1, at(7 + n % 3, "09:00") + timedelta(seconds=n))
            for n in range(6000)
        ],
        "hearing_changes": [
            (key, key, "delete", noon, noon, *[None] * 4) for key in range(3)
        ],
    }
    return write_tables(data_dir, **make_scenario_tables() | skewed_tables)


def measure_max_task_rows(spark, job_name, data_dir, num_partitions):
    """Run a job with the given shuffle partition count, verify its result and return the most rows any task read."""
    job = all_jobs()[job_name]
    scaled_down_conf = {
        TASK_ROWS: 500,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with settings(spark, scaled_down_conf), task_loads(spark) as rows_per_task:
        assert assert_matches_sql(job(spark, data_dir), job, data_dir) > 0
    return max(rows_per_task)


@pytest.mark.parametrize(
    "name",
    [
        "hearing_reminders",
        "source_sql_reminders",
        "unreachable_hearings",
        "defendant_conflicts",
        "match_replies",
        "order_reminders",
        "similar_party_names",
        "frequent_recipients",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(all_jobs()[name](spark, small_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_daily_list_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(hearing_reminders(spark, small_dir))
    assert (
        "In(phone_type, [CELL,MOBILE])" in plan
        and "EqualTo(lookup_type,CourtRoom)" in plan
    )
    assert not re.search("judge_name|filed_date|connection_type|hearing_id", plan)


def test_phones_are_filtered_to_due_hearings_before_aggregation(spark, tmp_path):
    tables = make_scenario_tables()
    tables["phones"] += [
        (key, key, "CELL", f"290{key:07}") for key in range(1000, 21_000)
    ]
    data_dir = write_tables(tmp_path, **tables)
    with task_loads(spark) as rows_per_task:
        assert hearing_reminders(spark, data_dir, as_of=TODAY).count() == 11
        assert all_jobs()["reminder_outbox"](spark, data_dir, as_of=TODAY).count() == 7
    assert sum(rows_per_task) < 500


def test_conflict_detection_splits_skewed_defendant_across_tasks(spark, tmp_path):
    hearings = [
        (key, 1, 1 + key % 2, 1, at(7, "09:00") + timedelta(milliseconds=key))
        for key in range(20_000)
    ]
    data_dir = write_tables(tmp_path, **make_scenario_tables() | {"hearings": hearings})
    with settings(
        spark, {HOT_GROUP_ROWS: 2000, "spark.sql.shuffle.partitions": 64}
    ), task_loads(spark) as rows_per_task:
        conflicts = rows(
            all_jobs()["defendant_conflicts"](spark, data_dir),
            "conflict_count",
            "first_conflict_id",
        )
    assert sorted(conflicts) == [(10_000, 0)] * 10_000 + [(10_000, 1)] * 10_000
    # The largest window partition has 40,000 rows before splitting.
    assert max(rows_per_task) < 15_000


def test_refresh_shuffles_hearings_twice_to_publish_and_three_times_to_update(
    spark, tmp_path
):
    data_dir = write_skewed_calendar(tmp_path, cases=100)
    refresh = all_jobs()["refresh_reminder_lists"]
    with task_loads(spark, written=True) as rows_per_task:
        assert assert_matches_sql(refresh(spark, data_dir), refresh, data_dir) == 3
    assert sum(rows_per_task) < 5.5 * 6000


@pytest.mark.parametrize(("cases", "partitions"), [(1000, 2), (1, 16)])
def test_verify_reminder_counts_bounds_rows_per_task(
    spark, tmp_path, cases, partitions
):
    assert (
        measure_max_task_rows(
            spark,
            "verify_reminder_counts",
            write_skewed_calendar(tmp_path, cases),
            partitions,
        )
        < 1000
    )


@pytest.mark.parametrize(("cases", "partitions"), [(1000, 2), (1, 16)])
def test_daily_hearing_runs_bounds_rows_per_task(spark, tmp_path, cases, partitions):
    assert (
        measure_max_task_rows(
            spark,
            "daily_hearing_runs",
            write_skewed_calendar(tmp_path, cases),
            partitions,
        )
        < 1000
    )


def test_sampling_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_final_plan(all_jobs()["sample_hearings_for_review"](spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_join_groups_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    scaled_down_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 64,
    }
    with settings(spark, NO_BROADCAST_CONF | scaled_down_conf):
        joined_df = join_groups(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.agg(F.max(col("id") + col("count")))
        )


def test_duplicate_hearings_and_phones_do_not_cause_join_explosion(spark, tmp_path):
    keys = range(1000, 101_000)
    tables = make_scenario_tables()
    tables["hearings"] = [(key, 1, 1, 1, at(7, "09:00")) for key in keys]
    tables["phones"] = [(key, 101, "CELL", "2025550141") for key in keys]
    data_dir = write_tables(tmp_path, **tables)
    assert hearing_reminders(spark, data_dir, as_of=TODAY).count() == 1
    assert rows(verify_reminder_counts(spark, data_dir)) == [(TODAY, 10**5, 10**10, 1)]


@pytest.mark.parametrize(
    "name",
    [
        "approx_monthly_recipients",
        "daily_run_completeness",
        "defendant_conflicts",
        "frequent_recipients",
        "match_replies",
        "missed_phone_types",
        "related_case_groups",
        "reminder_coverage",
    ],
)
def test_skewed_party_does_not_cause_quadratic_work(spark, crowded_dir, name):
    """A many-to-many join of this party's rows from any two tables would produce billions of rows and time out."""
    timeout_timer = Timer(180, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        all_jobs()[name](spark, crowded_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    finally:
        timeout_timer.cancel()
