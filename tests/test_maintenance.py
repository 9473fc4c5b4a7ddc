from datetime import UTC, datetime, timedelta

from docketbell.plans.loading.maintenance import maintain_court_database
from docketbell.sources.database import Database
from tests.scenarios import TODAY, at, insert
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    rows,
    stopping_after,
    write_tables,
)

NOON = datetime(2024, 3, 3, 17, tzinfo=UTC)

EXTRACT = {
    "hearing_types": [(1, "ARR", "Arraignment")],
    "parties": [(1, "Pat", "Stored")],
    "sessions": [(1, "A", None)],
    "cases": [(1, "CM-1", 1, "CIVIL", None)],
    "phones": [(1, 1, "CELL", "stored")],
    "hearings": [(1, 1, 1, 1, at(1, "09:00"))],
}


def make_phone_row(row_id, phone_id, party_id, phone_number):
    values = {
        "phone_id": phone_id,
        "party_id": party_id,
        "phone_type": "CELL",
        "phone_number": phone_number,
    }
    return insert(row_id, "phones", "phone_id", **values)


FIRST_DELIVERY = {
    "load_rows": [
        insert(
            1, "cases", "case_id", "case_type", case_number="CM-2", first_defendant_id=1
        ),
        insert(
            2,
            "hearings",
            "hearing_id",
            case_id=1,
            session_id=1,
            hearing_type_id=1,
            start_at=at(2, "09:00"),
        ),
        make_phone_row(3, None, 1, "numbered"),
        make_phone_row(4, 7, 2, "before its party"),
        make_phone_row(6, 1, 1, "corrected"),
    ],
    "hearing_changes": [(1, 2, "update", NOON, NOON, 1, 1, 1, at(3, "09:00"))],
}


def test_incremental_loads_accumulate_across_interruptions_until_reset(
    spark, tmp_path, out_dir
):
    first_dir = write_tables(tmp_path / "a", **EXTRACT, **FIRST_DELIVERY)
    database = Database(spark, out_dir)
    for method, calls in (("append", 1), ("remove", 1), ("remove", 2)):
        with stopping_after(Database, method, calls):
            maintain_court_database(spark, first_dir, out_dir=out_dir)
    assert_matches_sql(
        maintain_court_database(spark, first_dir, out_dir=out_dir),
        maintain_court_database,
        first_dir,
    )
    files = list_data_files(out_dir)
    maintain_court_database(spark, first_dir, out_dir=out_dir)
    assert list_data_files(out_dir) == files

    second_batch = [
        make_phone_row(4, 7, 2, "before its party"),
        make_phone_row(5, 1, 1, "overtaken"),
        make_phone_row(7, 8, 1, "renumbered"),
        insert(8, "parties", "party_id", first_name="Pat", last_name="Late"),
    ]
    maintain_court_database(
        spark, write_tables(tmp_path / "b", load_rows=second_batch), out_dir=out_dir
    )
    phones = spark.sql(
        "SELECT PartyPhoneID, PartyID, PhoneNumber FROM dbo.tblPartyPhone"
    )
    assert_same_rows(
        phones, [(1, 1, "corrected"), (7, 2, "before its party"), (8, 1, "renumbered")]
    )
    assert_same_rows(
        database.cases.select("case_id", "case_type"), [(1, "CIVIL"), (2, "CRIMINAL")]
    )
    assert_same_rows(
        database.hearings.select("hearing_id", "start_at"),
        [(1, at(1, "09:00")), (2, at(3, "09:00"))],
    )

    reset_result = maintain_court_database(
        spark, first_dir, out_dir=out_dir, reset=True
    )
    assert_matches_sql(reset_result, maintain_court_database, first_dir)


def test_sql_date_filter_prunes_other_partitions(spark, tmp_path, out_dir):
    maintain_court_database(
        spark,
        write_tables(tmp_path / "in", **EXTRACT, **FIRST_DELIVERY),
        out_dir=out_dir,
    )
    day = TODAY + timedelta(3)
    for file in list_data_files(f"{out_dir}/hearings.parquet"):
        if file.parent.name != f"hearing_date={day}":
            file.write_bytes(b"spoiled on purpose")
    assert rows(
        spark.sql(
            f"SELECT CaseEventID FROM dbo.tblCaseEvent WHERE CaseStartDate = '{day}'"
        )
    ) == [(2,)]
