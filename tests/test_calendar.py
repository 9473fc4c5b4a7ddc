import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from docketbell.operators import ordering
from docketbell.plans.calendar.conflicts import defendant_conflicts
from docketbell.plans.calendar.rooms import daily_docket
from docketbell.plans.changes.edits import merge_hearing_changes
from docketbell.plans.changes.extracts import compare_extracts
from docketbell.plans.changes.follow_up import refresh_reminder_lists
from docketbell.plans.messaging.outbox import reminder_outbox
from docketbell.plans.reminders.publishing import (
    backfill_reminders,
    get_published_lists,
)
from docketbell.settings import TASK_ROWS
from tests.scenarios import TODAY, at, make_scenario_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    rows,
    settings,
    task_loads,
    write_tables,
)

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


def make_change(change_id, hearing_id, change_type, *values):
    return (change_id, hearing_id, change_type, NOON, NOON, *(values or [None] * 4))


def test_conflicts_match_pairwise_sql_for_skewed_defendant_key(spark, tmp_path):
    rng = random.Random(3)
    offsets = [
        timedelta(minutes=rng.randrange(0, 4000, 5), microseconds=rng.randrange(2))
        for _ in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        parties=[(1, "Pat", "Person")],
        cases=[(1, "A", 1, "CRIMINAL", None)],
        sessions=[(key, room, None) for key, room in enumerate("AAAAAABC")],
        hearings=[
            (key, 1, rng.randrange(8), 1, at(0, "20:00") + offset)
            for key, offset in enumerate(offsets)
        ],
    )
    assert (
        assert_matches_sql(
            defendant_conflicts(spark, data_dir), defendant_conflicts, data_dir
        )
        > 200
    )


def test_docket_files_are_sorted_by_room_and_position(spark, awkward_dir, out_dir):
    daily_docket(spark, awkward_dir, out_dir=out_dir)
    files = sorted(list_data_files(Path(out_dir) / "dockets/hearing_date=2024-03-12"))
    entries = [
        entry
        for file in files
        for entry in rows(pq.ParquetFile(file).read(), "room_code", "docket_position")
    ]
    assert len(entries) > 50 and entries == sorted(entries)


@pytest.mark.parametrize(("rooms", "saved_copies"), [(60, 0), (1, 1)])
def test_docket_numbering_bounds_task_size_and_stages_only_when_skewed(
    spark, tmp_path, out_dir, rooms, saved_copies
):
    calendar = {
        "sessions": [(key, f"R{key}", None) for key in range(rooms)],
        "hearings": [
            (key, 1 + key % 2, key % rooms, 1, at(7, f"09:{key % 59:02}"))
            for key in range(3000)
        ],
    }
    data_dir = write_tables(tmp_path / "in", **make_scenario_tables() | calendar)
    with (
        settings(spark, {TASK_ROWS: 500, "spark.sql.shuffle.partitions": 2}),
        patch.object(
            ordering, "stage_sorted", wraps=ordering.stage_sorted
        ) as stage_spy,
        task_loads(spark) as record_counts,
    ):
        assert (
            assert_matches_sql(
                daily_docket(spark, data_dir, out_dir=out_dir), daily_docket, data_dir
            )
            == 3000
        )
    assert stage_spy.call_count == saved_copies and max(record_counts) < 750
    files = sorted(list_data_files(out_dir))
    entries = [
        entry
        for file in files
        for entry in rows(pq.ParquetFile(file).read(), "room_code", "docket_position")
    ]
    assert entries == sorted(entries)


def test_change_feed_merge_is_idempotent(
    spark, awkward, awkward_dir, tmp_path, out_dir
):
    merged_rows = rows(merge_hearing_changes(spark, awkward_dir, out_dir=out_dir))
    rerun_dir = write_tables(
        tmp_path / "again", **awkward | {"hearings": [row[:5] for row in merged_rows]}
    )
    assert_same_rows(
        merge_hearing_changes(spark, rerun_dir, out_dir=out_dir), merged_rows
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/hearing_changes")
    assert set(rows(quarantined_df, "reason")) == {
        ("unknown_kind",),
        ("missing_value",),
    }


def test_compare_extracts_reports_added_changed_and_removed_hearings(spark, tmp_path):
    nine, ten = at(1, "09:00"), at(1, "10:00")
    old_dir = write_tables(
        tmp_path / "old",
        hearings=[(1, 1, 1, 1, nine), (2, 1, 1, 1, nine), (3, 1, 1, 1, nine)],
    )
    new_dir = write_tables(
        tmp_path / "new",
        hearings=[(1, 1, 1, 1, nine), (3, 1, 2, 2, ten), (4, 1, 1, 1, ten)],
    )
    assert sorted(rows(compare_extracts(spark, old_dir, new_dir))) == [
        (2, "removed", (), nine, None),
        (3, "changed", ("hearing_type_id", "session_id", "start_at"), nine, ten),
        (4, "added", (), None, ten),
    ]


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path, out_dir):
    tables = make_scenario_tables()
    unchanged_hearings = [(1, 1, 1, 1, at(7, "09:00")), (5, 4, 1, 1, at(9, "09:00"))]
    tables["hearings"] = [
        *unchanged_hearings,
        (2, 1, 1, 1, at(7, "09:00")),
        (3, 2, 1, 1, at(8, "09:00")),
    ]
    rescheduled = (2, 1, 1, at(9, "11:00"))
    changes = [make_change(1, 2, "delete"), make_change(2, 3, "update", *rescheduled)]
    data_dir = write_tables(tmp_path / "in", **tables, hearing_changes=changes)
    backfill_reminders(spark, data_dir, out_dir=out_dir)
    unaffected_files = list_data_files(f"{out_dir}/lists/as_of={TODAY}")

    differences = rows(
        refresh_reminder_lists(spark, data_dir, out_dir=out_dir),
        "difference",
        "start_at",
    )
    assert sorted(differences) == [
        ("added", at(9, "11:00")),
        ("removed", at(8, "09:00")),
    ]
    assert list_data_files(f"{out_dir}/lists/as_of={TODAY}") == unaffected_files
    updated_dir = write_tables(
        tmp_path / "edited",
        **tables | {"hearings": [*unchanged_hearings, (3, *rescheduled)]},
    )
    assert_matches_sql(
        get_published_lists(spark, out_dir).read(), backfill_reminders, updated_dir
    )
    assert refresh_reminder_lists(spark, data_dir, out_dir=out_dir).isEmpty()


def test_outbox_deduplicates_messages_across_runs(
    spark, scenario_dir, tmp_path, out_dir
):
    first_run = rows(reminder_outbox(spark, scenario_dir, as_of=TODAY, out_dir=out_dir))
    tables = make_scenario_tables()
    tables["phones"].append((99, 110, "CELL", "2025550150"))
    second_run = rows(
        reminder_outbox(
            spark, write_tables(tmp_path / "in", **tables), as_of=TODAY, out_dir=out_dir
        )
    )
    assert (
        len(first_run) == 7
        and len(second_run) == 8
        and set(first_run) < set(second_run)
    )
    assert any(
        "case CM-2024-000097 has a hearing on 2024-03-10 at 02:30." in message[-1]
        for message in first_run
    )
