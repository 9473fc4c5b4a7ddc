from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from docketbell.operators.constraints import ConstraintError
from docketbell.plans.changes.edits import merge_hearing_changes
from docketbell.plans.loading.inserts import (
    append_rows,
    load_insert_batches,
    load_with_quarantine,
)
from docketbell.plans.loading.lifecycle import (
    build_court_database,
    partition_hearings,
    reanchor_calendar,
)
from docketbell.plans.loading.phones import upsert_phones
from docketbell.plans.loading.recurring import (
    append_recurring_hearings,
    fill_calendar_gaps,
)
from docketbell.plans.messaging.outbox import daily_run_completeness
from docketbell.plans.reminders.daily import hearing_reminders
from docketbell.plans.reminders.source_sql import source_sql_reminders
from docketbell.plans.steps.tables import add_new_parties
from docketbell.schema import CASES, LOADABLE, LOOKUPS, PARTIES, TABLES
from docketbell.sources.database import Database
from tests.scenarios import TODAY, at, insert, make_scenario_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    rows,
    stopping_after,
    write_tables,
)

NOON = datetime(2024, 3, 3, 17, tzinfo=UTC)


def make_change(change_id, hearing_id, start_at=None):
    """Build a change record: an update for a case 1 hearing if start_at is given, otherwise a delete."""
    operation, values = (
        ("update", (1, 1, 1, start_at)) if start_at else ("delete", (None,) * 4)
    )
    return (change_id, hearing_id, operation, NOON, NOON, *values)


def test_interrupted_load_resumes_without_duplicating_batches(
    spark, awkward, awkward_dir, out_dir
):
    with stopping_after(Database, "append", calls=3):
        load_insert_batches(spark, awkward_dir, out_dir=out_dir)
    report = load_insert_batches(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(report, load_insert_batches, awkward_dir)

    database = Database(spark, out_dir)
    loaded_counts = dict(rows(report.groupBy("target_table").sum("loaded_rows")))
    for spec in LOADABLE:
        table = rows(database[spec.name])
        assert set(awkward[spec.name]) <= set(table)
        assert (
            len({row[0] for row in table})
            == len(table)
            == len(awkward[spec.name]) + loaded_counts[spec.name]
        )
    quarantined_df = spark.read.parquet(database.quarantine("load_rows"))
    assert quarantined_df.count() == len(awkward["load_rows"]) - sum(
        loaded_counts.values()
    )


def test_incremental_load_inserts_only_new_rows_and_updates_daily_list(
    spark, tmp_path, out_dir
):
    initial_rows = [
        insert(
            1,
            "hearings",
            "hearing_id",
            case_id=50,
            session_id=1,
            hearing_type_id=1,
            start_at=at(7, "16:00"),
        ),
        insert(
            2,
            "case_parties",
            "case_party_id",
            "connection_type",
            case_id=50,
            party_id=1,
        ),
        insert(
            3,
            "cases",
            "case_type",
            case_id=50,
            case_number="NEW-1",
            first_defendant_id=1,
        ),
        insert(4, "parties", party_id=60, first_name="Pat"),
        insert(
            5,
            "cases",
            "case_type",
            case_id=51,
            case_number="NEW-2",
            first_defendant_id=60,
        ),
        insert(
            6,
            "hearings",
            "hearing_id",
            case_id=51,
            session_id=1,
            hearing_type_id=1,
            start_at=at(7, "16:00"),
        ),
    ]
    new_rows = [
        insert(
            7,
            "cases",
            "case_id",
            case_number="NEW-1",
            case_type="CIVIL",
            first_defendant_id=1,
        ),
        insert(
            8,
            "cases",
            "case_id",
            case_number="NEW-3",
            case_type="",
            first_defendant_id=1,
        ),
    ]
    load_with_quarantine(
        spark,
        write_tables(tmp_path / "a", **make_scenario_tables(), load_rows=initial_rows),
        out_dir=out_dir,
    )
    report = load_with_quarantine(
        spark,
        write_tables(tmp_path / "b", load_rows=initial_rows + new_rows),
        out_dir=out_dir,
    )
    assert [row[2:] for row in sorted(rows(report))] == [
        (None, 26),
        (None, 301),
        (None, 50),
        ("not_null", None),
        ("foreign_key", None),
        ("foreign_key", None),
        ("unique", None),
        (None, 51),
    ]
    new_cases = Database(spark, out_dir).cases.where("case_id >= 50")
    assert_same_rows(
        new_cases, [(50, "NEW-1", 1, "CRIMINAL", None), (51, "NEW-3", 1, "", None)]
    )
    assert (50, 301) in rows(
        hearing_reminders(spark, out_dir, as_of=TODAY), "case_id", "case_party_id"
    )


def test_append_rows_is_idempotent_and_atomic(spark, scenario_dir, out_dir):
    database = Database(spark, scenario_dir).working_copy(
        out_dir, [LOOKUPS, PARTIES, CASES]
    )
    for _ in range(2):
        append_rows(
            database,
            "cases",
            [{"first_defendant_id": 1, "case_number": "NEW-1"}],
            "walk_in",
        )
    append_rows(
        database,
        "lookups",
        [{"lookup_type": "CourtRoom", "lookup_code": "X0", "description": ""}],
        "room",
    )
    conflicting_batch = [
        {"first_defendant_id": 1, "case_number": number}
        for number in ("NEW-2", "NEW-1")
    ]
    with pytest.raises(ConstraintError, match="unique"):
        append_rows(database, "cases", conflicting_batch, "clash")
    with pytest.raises(ConstraintError, match="foreign_key"):
        append_rows(
            database,
            "cases",
            [{"case_id": 70, "first_defendant_id": 9, "case_number": "NEW-3"}],
            "orphan",
        )
    assert rows(database.cases.where("case_id > 11")) == [
        (12, "NEW-1", 1, "CRIMINAL", None)
    ]
    assert database.lookups.count() == 3


def test_retry_does_not_duplicate_recurring_hearings(
    spark, awkward, awkward_dir, out_dir
):
    with stopping_after(Database, "append", calls=1):
        append_recurring_hearings(spark, awkward_dir, out_dir=out_dir)
    appended_df = append_recurring_hearings(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(appended_df, append_recurring_hearings, awkward_dir)

    database = Database(spark, out_dir)
    assert_same_rows(
        database.hearings, awkward["hearings"] + rows(appended_df.drop("series_id"))
    )
    rejection_reasons = dict(
        rows(
            spark.read.parquet(database.quarantine("hearing_series")),
            "series_id",
            "reason",
        )
    )
    assert len(rejection_reasons) + len(set(rows(appended_df, "series_id"))) == len(
        awkward["hearing_series"]
    )
    assert set(rejection_reasons.values()) == {
        "not_null",
        "bad_step",
        "bad_time",
        "reversed_dates",
        "foreign_key",
    }


def test_phone_upsert_is_idempotent(spark, awkward_dir, out_dir):
    upsert_phones(spark, awkward_dir, out_dir=out_dir)
    assert_matches_sql(
        upsert_phones(spark, awkward_dir, out_dir=out_dir), upsert_phones, awkward_dir
    )
    reasons = Counter(
        rows(spark.read.parquet(f"{out_dir}/quarantine/phones"), "reason")
    )
    assert set(reasons) == {("not_null",), ("foreign_key",)}


def test_reanchoring_overwrites_previous_calendar(spark, scenario_dir, out_dir):
    for days in (100, 3, 3):
        shifted_df = reanchor_calendar(
            spark,
            scenario_dir,
            as_of=TODAY + timedelta(days),
            old_anchor=TODAY,
            out_dir=out_dir,
        )
    expected = [
        (key, start + timedelta(3))
        for key, *_, start in make_scenario_tables()["hearings"]
    ]
    assert_same_rows(shifted_df.select("hearing_id", "start_at"), expected)


def test_single_day_reads_prune_other_partitions(spark, tmp_path, out_dir):
    queued_event = (1, 1, "queued", "+12025550141", NOON, NOON, 1, 1, None, None, None)
    data_dir = write_tables(
        tmp_path / "in", **make_scenario_tables(), message_events=[queued_event]
    )
    for _ in range(2):
        partition_hearings(spark, data_dir, out_dir=out_dir)
    Database(spark, data_dir).working_copy(out_dir, TABLES.values())
    assert rows(
        source_sql_reminders(
            spark, out_dir, sql="SELECT count(CaseID) FROM tblCaseEvent"
        )
    ) == [(25,)]
    for file in list_data_files(f"{out_dir}/hearings.parquet"):
        if file.parent.name != f"hearing_date={TODAY + timedelta(7)}":
            file.write_bytes(b"spoiled on purpose")
    assert hearing_reminders(spark, out_dir, as_of=TODAY).count() == 11
    assert source_sql_reminders(spark, out_dir, as_of=TODAY).count() == 11
    assert rows(daily_run_completeness(spark, out_dir)) == [(TODAY, 7, 1, False)]


def test_inserts_merges_and_upserts_share_database_without_data_loss(
    spark, tmp_path, out_dir
):
    def make_batch(first_row_id, day):
        hearing = {
            "case_id": 1,
            "session_id": 1,
            "hearing_type_id": 1,
            "start_at": at(day, "16:00"),
        }
        phone = {"party_id": 1, "phone_type": "CELL", "phone_number": str(day)}
        return [
            insert(first_row_id, "hearings", "hearing_id", batch_id=day, **hearing),
            insert(first_row_id + 1, "phones", "phone_id", batch_id=day, **phone),
        ]

    tables = make_scenario_tables()
    database = Database(spark, out_dir)
    correction = insert(
        3, "phones", phone_id=19, party_id=1, phone_type="HOME", phone_number="30"
    )
    changes = [make_change(1, 1, at(40, "09:00")), make_change(2, 2)]
    first_dir = write_tables(tmp_path / "a", **tables, load_rows=make_batch(1, 30))
    second_dir = write_tables(
        tmp_path / "b",
        **tables,
        load_rows=[*make_batch(1, 30), correction],
        hearing_changes=changes,
    )
    third_dir = write_tables(
        tmp_path / "c", **tables, load_rows=make_batch(1, 30) + make_batch(4, 31)
    )

    build_court_database(spark, first_dir, out_dir=out_dir)
    load_insert_batches(spark, first_dir, out_dir=out_dir)
    merge_hearing_changes(spark, second_dir, out_dir=out_dir)
    upsert_phones(spark, second_dir, out_dir=out_dir)
    load_insert_batches(spark, third_dir, out_dir=out_dir)
    new_hearings = [(26, 1, 1, 1, at(30, "16:00")), (27, 1, 1, 1, at(31, "16:00"))]
    assert_same_rows(
        database.hearings,
        [(1, 1, 1, 1, at(40, "09:00")), *tables["hearings"][2:], *new_hearings],
    )
    expected_phones = [*tables["phones"], (19, 1, "HOME", "30"), (20, 1, "CELL", "31")]
    assert_same_rows(database.phones, expected_phones)

    with pytest.raises(ValueError, match="holds loaded rows"):
        partition_hearings(spark, first_dir, out_dir=out_dir)
    reanchor_calendar(spark, first_dir, as_of=TODAY, old_anchor=TODAY, out_dir=out_dir)
    load_insert_batches(spark, third_dir, out_dir=out_dir)
    assert_same_rows(database.hearings, tables["hearings"] + new_hearings)
    assert_same_rows(database.phones, expected_phones)


def test_merge_rewrites_only_affected_partitions_and_resumes_after_interruption(
    spark, tmp_path, out_dir
):
    hearings = [
        (key, 1, 1, 1, at(day, "09:00")) for key, day in enumerate([1, 1, 2, 3, 3])
    ]
    first_dir = write_tables(
        tmp_path / "a",
        hearings=hearings,
        hearing_changes=[make_change(5, 0, at(1, "10:00")), make_change(6, 4)],
    )
    with stopping_after(Database, "replace", calls=1):
        merge_hearing_changes(spark, first_dir, out_dir=out_dir)
    merge_hearing_changes(spark, first_dir, out_dir=out_dir)
    unaffected_files = {
        file
        for file in list_data_files(out_dir)
        if file.parent.name == f"hearing_date={TODAY + timedelta(3)}"
    }

    # Changes 1 and 2 arrive late and are older than the changes already merged.
    changes = [
        make_change(1, 0, at(9, "09:00")),
        make_change(2, 4, at(3, "11:00")),
        make_change(7, 1, at(5, "09:00")),
        make_change(8, 2),
    ]
    second_dir = write_tables(tmp_path / "b", hearing_changes=changes)
    with stopping_after(Database, "remove", calls=1):
        merge_hearing_changes(spark, second_dir, out_dir=out_dir)
    expected = [
        (0, 1, 1, 1, at(1, "10:00"), 5),
        (1, 1, 1, 1, at(5, "09:00"), 7),
        (*hearings[3], None),
    ]
    assert_same_rows(
        merge_hearing_changes(spark, second_dir, out_dir=out_dir), expected
    )
    files = list_data_files(out_dir)
    merge_hearing_changes(spark, second_dir, out_dir=out_dir)
    assert unaffected_files and unaffected_files <= files == list_data_files(out_dir)


def test_incremental_append_skips_already_loaded_rows(spark, tmp_path, out_dir):
    for count in (1, 2, 2):
        same_name_parties = [
            insert(key, "parties", "party_id", first_name="Pat", last_name="New")
            for key in range(count)
        ]
        date_range = TODAY + timedelta(50), TODAY + timedelta(52)
        series = [(key, 1, 1, 1, *date_range, 1, 600 + key) for key in range(count)]
        data_dir = write_tables(
            tmp_path / str(count),
            **make_scenario_tables(),
            load_rows=same_name_parties,
            hearing_series=series,
        )
        assert add_new_parties(spark, data_dir, out_dir=out_dir).count() == 12 + count
        assert (
            fill_calendar_gaps(spark, data_dir, out_dir=out_dir).count()
            == 25 + 3 * count
        )


def test_valid_row_from_rejected_batch_is_loaded_individually(spark, tmp_path, out_dir):
    feed = [
        insert(1, "parties", party_id=60, first_name="Pat", last_name="Whole"),
        insert(2, "parties", party_id=61, first_name="Pat"),
        insert(
            3, "parties", batch_id=2, party_id=62, first_name="Pat", last_name="Alone"
        ),
    ]
    data_dir = write_tables(tmp_path / "in", load_rows=feed)
    load_insert_batches(spark, data_dir, out_dir=out_dir)
    report = load_with_quarantine(spark, data_dir, out_dir=out_dir)
    assert_same_rows(
        report.drop("target_table"),
        [(1, None, 60), (2, "not_null", None), (3, None, 62)],
    )
    assert sorted(rows(Database(spark, out_dir).parties, "party_id")) == [(60,), (62,)]
