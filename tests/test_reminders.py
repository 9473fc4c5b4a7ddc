from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from docketbell.plans.reminders import daily
from docketbell.plans.reminders.daily import (
    hearing_reminders,
    multi_lead_reminders,
    verify_reminder_counts,
)
from docketbell.plans.reminders.pairing import hearings_due
from docketbell.plans.reminders.publishing import (
    backfill_reminders,
    export_daily_reminders,
    read_exported,
)
from docketbell.plans.reminders.source_sql import source_sql_reminders
from docketbell.sources.database import Database
from docketbell.sources.day_folders import DatePartitionedTable
from tests.scenarios import CASES, TODAY, at, make_scenario_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    rows,
    stopping_after,
    write_tables,
)


def test_each_scenario_returns_expected_row_count(spark, scenario_dir):
    counts = Counter(
        case
        for case, in rows(
            hearing_reminders(spark, scenario_dir, as_of=TODAY), "case_id"
        )
    )
    assert {rule: counts[case] for case, (rule, *_) in CASES.items()} == {
        rule: n for rule, *_, n in CASES.values()
    }


def test_reminders_are_in_send_order_and_preserve_source_values(spark, scenario_dir):
    def make_row(case_id, start_time, phone_type, phone_number, room="North hall"):
        return (
            case_id,
            200 + case_id,
            f"CM-2024-{99 - case_id:06}",
            "Plea",
            at(7, start_time),
            room,
            phone_type,
            phone_number,
        )

    assert rows(hearing_reminders(spark, scenario_dir, as_of=TODAY)) == [
        make_row(4, "00:00", "CELL", "2025550144"),
        make_row(2, "02:30", "MOBILE", "202.555.0142"),
        make_row(9, "08:00", "CELL", "2025550149"),
        make_row(1, "09:15", "CELL", "2025550141"),
        make_row(8, "13:00", "CELL", "2025550148"),
        make_row(8, "13:00", "MOBILE", "2025550158 x3"),
        make_row(7, "13:00", "CELL", "202-555-0147"),
        make_row(7, "13:00", "CELL", "2025550147"),
        *[
            make_row(11, "23:59:59.997", "CELL", invalid_number, room=None)
            for invalid_number in ("", "0161", "NONE")
        ],
    ]


def test_reminder_counts_decrease_until_daily_hearings_end(spark, scenario_dir):
    counts = {
        as_of: row_counts
        for as_of, _, *row_counts in rows(verify_reminder_counts(spark, scenario_dir))
    }
    assert [counts.get(TODAY + timedelta(days)) for days in (0, 1, 2, 7, 8)] == [
        [12, 11],
        [2, 2],
        [1, 1],
        [1, 1],
        None,
    ]


def test_run_date_defaults_to_court_local_date(spark, scenario_dir, monkeypatch):
    monkeypatch.setattr(daily, "court_today", lambda: TODAY)
    assert daily.build_daily_list(Database(spark, scenario_dir)).count() == 11


def test_hearings_due_matches_with_and_without_date_column(spark, scenario_dir):
    database = Database(spark, scenario_dir)
    assert_same_rows(
        hearings_due(database.hearings, TODAY),
        hearings_due(database.calendar, TODAY).drop("hearing_date"),
    )


def test_duplicates_and_codefendants_do_not_affect_reminders(
    spark, scenario_dir, tmp_path
):
    tables = make_scenario_tables()
    for name in ("phones", "hearings"):
        tables[name] += [(key + 1000, *rest) for key, *rest in tables[name]]
    tables["case_parties"].append((301, 2, 108, "DEFENDANT"))
    reminders = hearing_reminders(spark, write_tables(tmp_path, **tables), as_of=TODAY)
    assert_same_rows(reminders, hearing_reminders(spark, scenario_dir, as_of=TODAY))


def test_lead_days_and_phone_types_are_configurable(spark, scenario_dir):
    phone_types = ["HOME", "CELL PHONE"]
    reminders = multi_lead_reminders(
        spark, scenario_dir, as_of=TODAY, lead_days=[7, 1], phone_types=phone_types
    )
    assert rows(reminders, "lead_days", "case_id") == [(1, 9), (7, 9), (7, 3)]


def test_export_overwrites_only_run_date_partition(
    spark, scenario_dir, empty_dir, out_dir
):
    tomorrow = TODAY + timedelta(1)
    for as_of in (tomorrow, TODAY, TODAY):
        export_daily_reminders(
            spark, scenario_dir, as_of=as_of, out_dir=out_dir, file_formats=["csv"]
        )
    reminders = hearing_reminders(spark, scenario_dir, as_of=TODAY)
    assert rows(read_exported(spark, out_dir, TODAY, "csv")) == rows(reminders)

    export_daily_reminders(
        spark, empty_dir, as_of=TODAY, out_dir=out_dir, file_formats=["csv"]
    )
    assert [
        read_exported(spark, out_dir, day, "csv").count() for day in (TODAY, tomorrow)
    ] == [0, 2]

    (Path(out_dir) / f"csv/as_of={tomorrow}/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_exported(spark, out_dir, tomorrow, "csv")


def test_interrupted_backfill_resumes_with_unfinished_dates(
    spark, scenario_dir, out_dir
):
    with stopping_after(DatePartitionedTable, "replace_days", calls=2):
        backfill_reminders(spark, scenario_dir, out_dir=out_dir, days_per_step=5)
    first_step_files = list_data_files(f"{out_dir}/lists/as_of={TODAY - timedelta(6)}")
    assert_matches_sql(
        backfill_reminders(spark, scenario_dir, out_dir=out_dir),
        backfill_reminders,
        scenario_dir,
    )
    final_files = list_data_files(out_dir)
    assert first_step_files and first_step_files < final_files
    backfill_reminders(spark, scenario_dir, out_dir=out_dir)
    assert list_data_files(out_dir) == final_files


@pytest.mark.parametrize(
    "spell", [str, str.upper, "dbo.{}".format, lambda name: f"DBO.{name.lower()}"]
)
def test_source_identifiers_resolve_regardless_of_casing_or_schema_prefix(
    spark, scenario_dir, spell
):
    sql = f"""
        -- The clerk's own query, in which CURRENT_DATE is the run date.
        SELECT DISTINCT {spell('fnGetLookupDescription')}(s.courtroomcode, 'CourtRoom') AS Room,
            {spell('fnGetLookupDescription')}(s.COURTROOMCODE, 'courtroom') AS Miscased, 'current_date' AS Word
        FROM {spell('tblEvent')} s JOIN {spell('tblCaseEvent')} h ON h.EventID = s.EventID
        WHERE h.CaseStartDateTime >= CURRENT_DATE + 7 AND h.CaseStartDateTime < current_date() + 8
        ORDER BY Room;
    """
    result = source_sql_reminders(spark, scenario_dir, sql=sql, as_of=TODAY)
    assert result.columns == ["room", "miscased", "word"]
    assert rows(result) == [
        (None, None, "current_date"),
        ("North hall", None, "current_date"),
    ]


def test_invalid_sql_raises_and_preserves_current_database(spark, scenario_dir):
    original_database = spark.catalog.currentDatabase()
    with pytest.raises(AnalysisException):
        source_sql_reminders(spark, scenario_dir, sql="SELECT Verdict FROM tblCase")
    assert spark.catalog.currentDatabase() == original_database


def test_source_sql_resolves_only_tables_in_current_data_dir(
    spark, scenario_dir, tmp_path
):
    assert source_sql_reminders(spark, scenario_dir, sql="FROM tblParty").count() == 12
    write_tables(tmp_path, **make_scenario_tables())
    (tmp_path / "parties.parquet").unlink()
    assert source_sql_reminders(spark, str(tmp_path), as_of=TODAY).count() == 11
    with pytest.raises(AnalysisException):
        source_sql_reminders(spark, str(tmp_path), sql="FROM tblParty")
