"""Check jobs against hand-computed results on small synthetic tables, independently of the reference SQL."""

from datetime import UTC, datetime, timedelta

import pytest

from docketbell.plans.changes.history import calendar_at, hearing_history
from docketbell.plans.identity.parties import numbers_from_duplicates
from docketbell.plans.loading.checks import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_unique,
)
from docketbell.plans.messaging.delivery import failing_numbers, hearings_to_call
from docketbell.plans.messaging.outbox import daily_run_completeness
from docketbell.plans.messaging.replies import match_replies, texts_after_opt_out
from docketbell.plans.reminders.reach import unreachable_hearings
from docketbell.plans.reminders.send_lists import double_texts
from tests.scenarios import TODAY, at, insert, make_scenario_tables
from tests.support import assert_same_rows, rows, write_tables

NOON = datetime(2024, 3, 3, 17, tzinfo=UTC)
ANA, BO = "+12025550141", "+12025550142"


def after(hours, microseconds=0):
    return NOON + timedelta(hours=hours, microseconds=microseconds)


def make_event(
    event_id,
    message_id,
    event_type,
    phone_number,
    event_time,
    hearing_id=None,
    text=None,
):
    return (
        event_id,
        message_id,
        event_type,
        phone_number,
        event_time,
        event_time,
        hearing_id,
        None,
        None,
        text,
        None,
    )


@pytest.fixture(scope="module")
def checked_dir(tmp_path_factory):
    tables = make_scenario_tables()
    tables["phones"].append((90, 777, "CELL", ""))
    tables["load_rows"] = [
        insert(1, "parties", "party_id", first_name="", last_name=" "),
        insert(2, "parties", "last_name", first_name="No key"),
        insert(3, "parties", party_id=500),
        insert(
            4,
            "cases",
            "case_type",
            case_id=1,
            case_number="CM-2024-000098",
            first_defendant_id=500,
        ),
        insert(
            5,
            "cases",
            case_id=500,
            case_number="CM-2024-000098 ",
            first_defendant_id=777,
        ),
        insert(6, "cases", "case_type", case_id=500, case_number="CM-2024-000098 "),
        insert(
            7,
            "case_parties",
            "case_party_id",
            "connection_type",
            case_id=1,
            party_id=101,
        ),
        insert(8, "case_parties", "case_party_id", "connection_type", case_id=1),
        insert(
            9,
            "phones",
            "phone_id",
            party_id=777,
            phone_type="CELL",
            phone_number="",
            case_id=888,
        ),
        insert(
            10,
            "hearings",
            hearing_id=500,
            case_id=500,
            session_id=9,
            hearing_type_id=9,
            start_at=at(1, "09:00"),
        ),
        insert(11, "hearing_types", hearing_type_id=9),
        insert(12, "Parties", party_id=777),
    ]
    return write_tables(tmp_path_factory.mktemp("checked"), **tables)


def test_not_null_check_ignores_nulls_filled_during_load(spark, checked_dir):
    report = rows(check_not_null(spark, checked_dir))
    assert len(report) == 22 and ("sessions", "room_code", 0, 0) in report
    assert sorted(row for row in report if row[3]) == [
        ("case_parties", "party_id", 2, 1),
        ("cases", "case_type", 3, 1),
        ("cases", "first_defendant_id", 3, 1),
        ("parties", "first_name", 3, 1),
        ("parties", "last_name", 3, 2),
        ("parties", "party_id", 3, 1),
    ]


def test_primary_key_check_finds_duplicates_per_table(spark, checked_dir):
    assert_same_rows(
        check_primary_key(spark, checked_dir),
        [("cases", 1, 1, 1, 4), ("cases", 500, 0, 2, 5)],
    )


def test_unique_check_compares_values_exactly(spark, checked_dir):
    expected = [(4, "cases", 1, 4), (6, "cases", None, 5), (7, "case_parties", 201, 7)]
    assert_same_rows(check_unique(spark, checked_dir), expected)


def test_foreign_key_check_accepts_invalid_parent_rows_and_ignores_unknown_tables(
    spark, checked_dir
):
    expected = [
        ("cases", "first_defendant_id", 777, 0, 1),
        ("phones", "party_id", 777, 1, 1),
        ("hearings", "session_id", 9, 0, 1),
        ("hearings", "hearing_type_id", 9, 0, 1),
    ]
    assert_same_rows(check_foreign_key(spark, checked_dir), expected)


def test_unreachable_hearings_reports_first_applicable_reason(spark, tmp_path):
    tables = make_scenario_tables()
    tables["cases"].append((12, "unlinked", 101, "CIVIL", None))
    reasons = {
        (99, 9, 9): "no_case",
        (10, 9, 9): "no_session",
        (10, 1, 9): "no_type",
        (12, 1, 1): "no_defendant_link",
        (10, 1, 1): "no_phone",
        (3, 1, 1): "no_mobile_type",
        (11, 1, 1): "not_dialable",
        (1, 2, 1): None,
    }
    tables["hearings"] = [
        (key, *foreign_keys, at(7, "23:59")) for key, foreign_keys in enumerate(reasons)
    ]
    expected = [
        (key, case, TODAY, reason)
        for key, ((case, _, _), reason) in enumerate(reasons.items())
        if reason
    ]
    assert_same_rows(
        unreachable_hearings(spark, write_tables(tmp_path, **tables)), expected
    )


def test_duplicate_texts_occur_only_when_phone_format_or_type_differs(spark, tmp_path):
    tables = make_scenario_tables()
    tables["phones"] += [
        (90, 102, "CELL", "202.555.0142"),
        (91, 104, "CELL", "2025550144"),
    ]
    expected = [
        (2, "Plea", at(7, "02:30"), "North hall", BO, 2, 1),
        (7, "Plea", at(7, "13:00"), "North hall", "+12025550147", 2, 2),
    ]
    assert_same_rows(double_texts(spark, write_tables(tmp_path, **tables)), expected)


def test_history_tracks_changes_and_snapshot_excludes_late_arrivals(spark, tmp_path):
    first, second, third = ((1, 1, 1, at(day, "09:00")) for day in (1, 2, 3))
    changes = [
        (1, 1, "update", after(1), after(1), *first),
        (2, 1, "update", after(2), after(2), *second),
        (2, 1, "update", after(2), after(2), *second),
        (3, 1, "delete", after(2), after(9), None, None, None, None),
        (4, 1, "update", after(3), after(3), 1, None, 1, at(9, "09:00")),
        (5, 1, "update", after(4), after(9), *third),
        (6, 3, "insert", after(5), after(5), *first),
    ]
    data_dir = write_tables(
        tmp_path, hearings=[(1, *first), (2, *first)], hearing_changes=changes
    )
    expected = [
        (1, 1, *first, None, after(2)),
        (1, 2, *second, after(2), after(2)),
        (1, 3, *third, after(4), None),
        (2, 1, *first, None, None),
        (3, 1, *first, after(5), None),
    ]
    assert_same_rows(hearing_history(spark, data_dir), expected)
    snapshot_df = calendar_at(spark, data_dir, moment=after(5))
    assert_same_rows(snapshot_df, [(1, *second, 2), (2, *first, None), (3, *first, 6)])


def test_reply_match_window_is_168_hours_across_dst_change(spark, tmp_path):
    events = [
        make_event(1, 10, "queued", ANA, NOON, hearing_id=5),
        make_event(2, 20, "queued", ANA, NOON, hearing_id=6),
        make_event(3, 30, "reply", ANA, after(0, -1)),
        make_event(0, 40, "reply", ANA, NOON),
        make_event(5, 50, "reply", ANA, after(168, -1)),
        make_event(6, 60, "reply", ANA, after(168)),
        make_event(7, 70, "reply", ANA, after(168, 1)),
        make_event(8, 80, "reply", BO, after(1)),
    ]
    unmatched = [
        (3, ANA, None, None, None),
        (7, ANA, None, None, None),
        (8, BO, None, None, None),
    ]
    matched = [(0, ANA, 20, 6, 0), (5, ANA, 20, 6, 604_799), (6, ANA, 20, 6, 604_800)]
    assert_same_rows(
        match_replies(spark, write_tables(tmp_path, message_events=events * 2)),
        matched + unmatched,
    )


def test_failing_numbers_counts_failed_texts_since_last_delivery(spark, tmp_path):
    statuses = [
        (1, "failed"),
        (2, "failed"),
        (2, "delivered"),
        (3, "failed"),
        (3, "failed"),
        (4, "failed"),
    ]
    events = [
        make_event(hour, message, status, ANA, after(hour))
        for hour, (message, status) in enumerate(statuses)
    ]
    events += [make_event(9, 9, "failed", BO, NOON)] * 2
    assert rows(
        failing_numbers(spark, write_tables(tmp_path, message_events=events))
    ) == [(ANA, after(2), 2, after(5))]


def test_reports_only_texts_between_opt_out_and_opt_in(spark, tmp_path):
    events = [
        make_event(hour, hour, "queued", ANA, after(hour), hearing_id=7)
        for hour in (1, 2, 3, 5)
    ]
    events += [
        make_event(20, 20, "reply", ANA, after(2), text=" stop"),
        make_event(21, 21, "reply", ANA, after(4), text="START"),
    ]
    events += [
        make_event(22, 22, "reply", BO, NOON, text="stop it"),
        make_event(23, 23, "queued", BO, after(1)),
    ]
    result_df = texts_after_opt_out(
        spark, write_tables(tmp_path, message_events=events)
    )
    assert rows(result_df) == [(3, 3, ANA, 7, after(3), after(2))]


def test_call_list_excludes_hearings_with_delivered_text(spark, tmp_path):
    start = at(3, "09:00")
    hearings = [(key, 1, 1, 1, start) for key in (1, 2, 3, 4)] + [
        (5, 1, 1, 1, at(4, "00:00"))
    ]
    texts = {
        10: (2, "failed"),
        11: (2, "sent"),
        12: (3, "failed"),
        13: (4, "failed"),
        14: (4, "delivered"),
    }
    events = [
        make_event(message, message, "queued", ANA, NOON, hearing)
        for message, (hearing, _) in texts.items()
    ]
    events += [
        make_event(message + 10, message, status, ANA, after(1))
        for message, (_, status) in texts.items()
    ]
    result_df = hearings_to_call(
        spark,
        write_tables(tmp_path, hearings=hearings, message_events=events),
        as_of=TODAY,
    )
    expected = [
        (1, 1, start, 0, "never_queued"),
        (2, 1, start, 2, "no_result"),
        (3, 1, start, 1, "all_failed"),
    ]
    assert_same_rows(result_df, expected)


def test_flags_day_without_queued_texts_as_missed_run(spark, tmp_path):
    hearings = [
        (1, 1, 1, 1, at(7, "09:00")),
        *((day, 8, 1, 1, at(day, "09:00")) for day in (6, 7, 8, 9, 10)),
    ]
    events = [
        make_event(1, 1, "queued", ANA, NOON, 1),
        make_event(2, 2, "queued", "+12025550158", after(48), 9),
    ]
    data_dir = write_tables(
        tmp_path,
        **make_scenario_tables() | {"hearings": hearings, "message_events": events},
    )
    expected = [
        (TODAY, 3, 1, False),
        (TODAY + timedelta(1), 2, 0, True),
        (TODAY + timedelta(2), 2, 1, False),
    ]
    assert_same_rows(daily_run_completeness(spark, data_dir), expected)


def test_recipient_uses_mobile_number_from_latest_duplicate_record(spark, tmp_path):
    tables = make_scenario_tables()
    tables["parties"] = [
        (103, "Ana", "Vell"),
        (501, "ANA", "VELL"),
        (502, "", "Vell, Ana"),
        (503, "Bo", "Vell"),
    ]
    for party in (501, 502, 503):
        tables["phones"] += [
            (party, party, "HOME", "2025550143"),
            (party + 10, party, "CELL", f"2025550{party}"),
        ]
    assert rows(numbers_from_duplicates(spark, write_tables(tmp_path, **tables))) == [
        (103, 1, 502, "+12025550502")
    ]
