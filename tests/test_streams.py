"""Streaming jobs must produce the same final table regardless of row order, batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketbell.plans.reminders.daily import build_daily_list
from docketbell.schema import TABLES
from docketbell.settings import HOT_GROUP_ROWS, STREAM_BATCH_BYTES, STREAM_INTERVAL
from docketbell.sources import batches
from docketbell.sources.batches import KeyedTable
from docketbell.sources.database import Database
from docketbell.streaming import calendar, conversations, flows, messages, staging
from tests.scenarios import TODAY, at, insert, make_scenario_tables
from tests.support import (
    make_arrow_table,
    list_data_files,
    rows,
    settings,
    stopping_after,
    task_loads,
)

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


class FileFeed:
    """A directory of Parquet tables, one of which is a streaming source populated one file at a time."""

    def __init__(self, data_dir: Path, streaming_table: str, tables: dict[str, list]):
        self.data_dir = str(data_dir)
        self._streamed = streaming_table
        self._inbox = data_dir / f"{streaming_table}.parquet"
        self._inbox.mkdir(parents=True)
        for name in TABLES.keys() - {streaming_table}:
            pq.write_table(
                make_arrow_table(name, tables.get(name, ())),
                data_dir / f"{name}.parquet",
            )

    def deliver(self, records: list) -> None:
        file_index = len(list(self._inbox.iterdir()))
        temp_file = self._inbox / "_draft"
        pq.write_table(make_arrow_table(self._streamed, records), temp_file)
        os.utime(temp_file, (NOON.timestamp() + file_index,) * 2)
        temp_file.rename(self._inbox / f"{file_index}.parquet")


def make_event(
    event_id, kind, offset_minutes, text=None, phone_number="+12025550100", message_id=1
):
    """Build a synthetic gateway log event."""
    event_time = NOON + timedelta(minutes=offset_minutes)
    return (
        event_id,
        message_id,
        kind,
        phone_number,
        event_time,
        event_time,
        None,
        None,
        None,
        text,
        None,
    )


def run_interrupted(spark, job, table_name, sink, tables, tmp_path):
    """Run a stream in three micro-batches, failing after the second is written but before it is committed."""
    feed = FileFeed(tmp_path / "in", table_name, tables)
    out_dir = str(tmp_path / "out")
    with settings(spark, {STREAM_BATCH_BYTES: 1}):
        feed.deliver(tables[table_name][0::3])
        feed.deliver(tables[table_name][1::3])
        with stopping_after(*sink, calls=2):
            job(spark, feed.data_dir, out_dir=out_dir)
        feed.deliver(tables[table_name][2::3])
        return job(spark, feed.data_dir, out_dir=out_dir)


def test_stream_with_trigger_interval_polls_until_stopped(spark, tmp_path, out_dir):
    feed = FileFeed(tmp_path / "in", "message_events", {})
    with settings(
        spark, {STREAM_INTERVAL: "200 milliseconds"}
    ), ThreadPoolExecutor() as pool:
        opt_outs_future = pool.submit(
            messages.stream_opt_outs, spark, feed.data_dir, out_dir=out_dir
        )
        for batch_id, command in enumerate(["STOP", "START"]):
            feed.deliver([make_event(batch_id, "reply", batch_id, command)])
            deadline = time.monotonic() + 120
            while (
                not Path(out_dir, f"opt_outs/checkpoint/commits/{batch_id}").exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert rows(opt_outs_future.result(), "opted_out", "command_count") == [(False, 2)]


def test_daily_list_reflects_streamed_hearing_changes(spark, tmp_path, out_dir):
    feed = FileFeed(tmp_path / "in", "hearing_changes", make_scenario_tables())
    feed.deliver([(2, 1, "delete", NOON, NOON, None, None, None, None)])
    calendar.stream_hearing_changes(spark, feed.data_dir, out_dir=out_dir)
    feed.deliver([(1, 1, "update", NOON, NOON, 1, 1, 1, at(7, "10:00"))])
    hearings_df = calendar.stream_hearing_changes(spark, feed.data_dir, out_dir=out_dir)
    case_ids = rows(
        build_daily_list(
            Database(spark, feed.data_dir).replacing(hearings=hearings_df), TODAY
        ),
        "case_id",
    )
    assert len(case_ids) == 10 and (1,) not in case_ids


def test_late_message_merges_two_conversations(spark, tmp_path, out_dir):
    feed = FileFeed(tmp_path / "in", "message_events", {})
    feed.deliver([make_event(1, "sent", 0), make_event(2, "reply", 60)])
    assert (
        conversations.stream_conversations(
            spark, feed.data_dir, out_dir=out_dir
        ).count()
        == 2
    )
    feed.deliver([make_event(3, "reply", 30), make_event(1, "sent", 0)])
    merged_df = conversations.stream_conversations(
        spark, feed.data_dir, out_dir=out_dir
    )
    assert rows(merged_df) == [("+12025550100", NOON, NOON + timedelta(hours=1), 1, 2)]


def test_unconfirmed_message_is_flagged_after_one_hour_and_cleared_by_late_receipt(
    spark, tmp_path, out_dir
):
    def count_unconfirmed(minutes):
        now = NOON + timedelta(minutes=minutes)
        return messages.stream_unconfirmed_messages(
            spark, feed.data_dir, now=now, out_dir=out_dir
        ).count()

    feed = FileFeed(tmp_path / "in", "message_events", {})
    feed.deliver([make_event(1, "sent", 0)])
    assert (count_unconfirmed(60), count_unconfirmed(61)) == (0, 1)
    feed.deliver([make_event(2, "delivered", 60)])
    assert count_unconfirmed(500) == 0


def test_waiting_row_is_staged_with_defaults_when_parent_arrives(
    spark, tmp_path, out_dir
):
    feed = FileFeed(tmp_path / "in", "load_rows", {})
    case = {"case_id": 5, "case_number": "A", "first_defendant_id": 9}
    feed.deliver(
        [
            {
                "row_id": 1,
                "batch_id": 1,
                "target_table": "cases",
                "omitted_columns": ["case_type"],
                **case,
            }
        ]
    )
    assert rows(staging.stream_load_rows(spark, feed.data_dir, out_dir=out_dir)) == [
        (1, "cases", "waiting")
    ]
    feed.deliver(
        [
            {
                "row_id": 2,
                "batch_id": 2,
                "target_table": "parties",
                "omitted_columns": [],
                "party_id": 9,
            }
        ]
    )
    outcomes_df = staging.stream_load_rows(spark, feed.data_dir, out_dir=out_dir)
    assert sorted(rows(outcomes_df)) == [
        (1, "cases", "staged"),
        (2, "parties", "not_null"),
    ]
    assert rows(
        spark.read.parquet(f"{out_dir}/staging/staged/cases"), "case_id", "case_type"
    ) == [(5, "CRIMINAL")]


def test_batch_does_not_rewrite_unrelated_waiting_rows(spark, tmp_path, out_dir):
    feed = FileFeed(
        tmp_path / "in", "load_rows", {"hearing_types": [(1, "PLEA", "Plea")]}
    )
    values = {"hearing_type_id": 1, "start_at": at(1, "09:00")}
    feed.deliver(
        [
            insert(key, "hearings", "hearing_id", case_id=key, session_id=key, **values)
            for key in range(50)
        ]
    )
    feed.deliver([insert(50, "cases", case_id=7)])
    feed.deliver(
        [insert(51, "sessions", session_id=7), insert(52, "sessions", session_id=8)]
    )
    with settings(spark, {STREAM_BATCH_BYTES: 1}):
        outcomes_df = staging.stream_load_rows(spark, feed.data_dir, out_dir=out_dir)
    assert (
        rows(outcomes_df.where("outcome = 'staged'"), "row_id") == [(7,)]
        and outcomes_df.count() == 53
    )
    assert set(
        rows(
            spark.read.parquet(f"{out_dir}/staging/waiting/changes").where("batch > 0"),
            "row_id",
        )
    ) == {(7,)}


@pytest.mark.parametrize(
    "job",
    [
        messages.stream_opt_outs,
        conversations.stream_conversations,
        flows.advance_message_flows,
    ],
)
def test_duplicates_do_not_cause_skew_and_small_batch_does_not_shuffle_history(
    spark, tmp_path, out_dir, job
):
    feed = FileFeed(tmp_path / "in", "message_events", {})
    feed.deliver(
        [
            make_event(key, "reply", 0, "STOP", f"+1290555{key:04}")
            for key in range(3000)
        ]
    )
    job(spark, feed.data_dir, out_dir=out_dir)
    feed.deliver([make_event(3000, "reply", 1, "START", "+12905550000")] * 5000)
    with task_loads(spark) as loads:
        result_df = job(spark, feed.data_dir, out_dir=out_dir)
    assert sum(loads) < 100 and result_df.count() == 3000


def test_flow_reads_signal_log_only_for_late_events(spark, tmp_path, out_dir):
    feed = FileFeed(tmp_path / "in", "message_events", {})
    feed.deliver([make_event(1, "queued", 0), make_event(3, "reply", 2, "Yes")])
    feed.deliver([make_event(2, "reply", 1, "I can not make it")])
    with settings(spark, {STREAM_BATCH_BYTES: 1}):
        states_df = flows.advance_message_flows(spark, feed.data_dir, out_dir=out_dir)
    assert rows(states_df, "next_message", "reply_count") == [("clerk_will_call", 2)]
    for file in list_data_files(f"{out_dir}/message_flows/signals"):
        file.write_bytes(b"spoiled on purpose")
    feed.deliver([make_event(4, "reply", 3, "Where?")])
    states_df = flows.advance_message_flows(spark, feed.data_dir, out_dir=out_dir)
    assert rows(states_df, "next_message", "reply_count") == [("clerk_will_call", 3)]


def test_final_flow_states_match_sequential_replay(
    spark, awkward, awkward_dir, tmp_path
):
    events_df = (
        Database(spark, awkward_dir)
        .message_events.where("event_kind IN ('queued', 'reply')")
        .distinct()
    )
    signals = rows(
        events_df.select(
            "occurred_at", "event_id", "e164", flows.signal().alias("signal")
        )
    )
    expected = {}
    for _, _, phone_number, signal in sorted(signals):
        expected[phone_number] = flows.FLOW[expected.get(phone_number, "new")].branches[
            signal
        ]
    with settings(spark, {HOT_GROUP_ROWS: 50}):
        job = flows.advance_message_flows
        sink = (KeyedTable, "upsert")
        states_df = run_interrupted(
            spark, job, "message_events", sink, awkward, tmp_path
        )
    assert dict(rows(states_df, "e164", "flow_state")) == expected


def test_reply_transition_depends_on_previous_state(spark, tmp_path):
    # Synthetic message exchanges; None represents a reminder.
    expected = {
        ("Yes",): "no_hearing_on_file",
        (None,): "ask_to_confirm",
        (None, "Yes"): "thank_for_confirming",
        (None, "I can not make it", "Yes"): "clerk_will_call",
        (None, "WRONG NUMBER", "Yes"): "apologize_and_remove",
        (None, "¿Dónde queda?"): "court_information",
        (None, ""): "list_reply_options",
        (None, " stop "): "confirm_opt_out",
        (None, "STOP", None, "Yes"): None,
        (None, "STOP", "start"): "welcome_back",
        (None, "Can I stop by the clerk first?"): "court_information",
        (None, "What time does it start?"): "court_information",
        (None, "Yes, keep texting this number", "Yes"): "thank_for_confirming",
        (None, "I will be at the bus stop"): "list_reply_options",
        (None, "Stop!"): "confirm_opt_out",
        (None, "How do I unsubscribe?"): "ask_if_stop_texts",
        (None, "please stop texting me", "Yes"): "confirm_opt_out",
        (None, "please stop texting me", "No"): "ask_to_confirm",
        (None, "don't stop texting me"): "thank_for_confirming",
        (None, "Who is this?", "Who is this?"): "ask_if_wrong_number",
        (None, "Who is this?", "Yes, keep texting this number"): "thank_for_confirming",
    }
    feed = FileFeed(tmp_path / "in", "message_events", {})
    feed.deliver(
        [
            make_event(
                10 * idx + 9 - step,
                "queued" if text is None else "reply",
                step,
                text,
                f"+120255501{idx:02}",
            )
            for idx, exchange in enumerate(expected)
            for step, text in enumerate(exchange)
        ]
    )
    next_messages = sorted(
        rows(flows.advance_message_flows(spark, feed.data_dir), "e164", "next_message")
    )
    assert [message for _, message in next_messages] == list(expected.values())


def test_every_state_has_valid_transition_for_every_signal():
    for state in flows.FLOW.values():
        assert (
            state.branches.keys() == set(flows.SIGNALS)
            and set(state.branches.values()) <= flows.FLOW.keys()
        )
