"""Eleven synthetic court cases, each exercising one business rule of the daily list."""

from datetime import date, datetime, time, timedelta

TODAY = date(2024, 3, 3)


def at(days_ahead: int, time_of_day: str) -> datetime:
    return datetime.combine(
        TODAY + timedelta(days_ahead), time.fromisoformat(time_of_day)
    )


def insert(row_id, table, *omitted_columns, batch_id=1, **values):
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "target_table": table,
        "omitted_columns": omitted_columns,
        **values,
    }


# Case ID -> (description, hearing start times, first defendant's phones, expected row count in today's list).
CASES = {
    1: (
        "later hearings and co-defendants are out",
        [at(7, "09:15"), at(21, "09:15")],
        [("CELL", "2025550141")],
        1,
    ),
    2: (
        "both mobile labels count, at a time the clocks skip",
        [at(7, "02:30")],
        [("MOBILE", "202.555.0142")],
        1,
    ),
    3: ("a landline gets nothing", [at(7, "10:45")], [("HOME", "2025550143")], 0),
    4: (
        "the day's own midnight is in",
        [at(7, "00:00")],
        [("CELL", "2025550144"), ("Cell", "2025550154")],
        1,
    ),
    5: ("the next midnight is out", [at(8, "00:00")], [("CELL", "2025550145")], 0),
    6: ("the days in between are out", [at(2, "11:30")], [("CELL", "2025550146")], 0),
    7: (
        "only exact repeats fold",
        [at(7, "13:00")],
        [("CELL", "2025550147")] * 2 + [("CELL", "202-555-0147")],
        2,
    ),
    8: (
        "every mobile gets a row",
        [at(7, "13:00")],
        [("CELL", "2025550148"), ("MOBILE", "2025550158 x3")],
        2,
    ),
    9: (
        "a case that sits daily is listed for one day",
        [at(day, "08:00") for day in range(1, 15)],
        [("CELL", "2025550149"), ("CELL PHONE", "2025550159")],
        1,
    ),
    10: ("no phone, no row", [at(7, "14:20")], [], 0),
    11: (
        "junk stays and the room is unknown",
        [at(7, "23:59:59.997")],
        [("CELL", n) for n in ("", "0161", "NONE")],
        3,
    ),
}


def make_scenario_tables() -> dict[str, list]:
    """Build the source rows for all scenarios, keyed by table name.

    The first defendant of case `n` is party `100 + n`, linked by `case_parties` row `200 + n`.
    Party 1 is a co-defendant in case 1.
    """
    hearings = [
        (case_id, 2 if case_id == 11 else 1, 1, start)
        for case_id, (_, start_times, _, _) in CASES.items()
        for start in start_times
    ]
    phones = [
        (100 + case_id, *phone)
        for case_id, (_, _, party_phones, _) in CASES.items()
        for phone in party_phones
    ]
    return {
        "lookups": [("CourtRoom", "N1", "North hall"), ("Building", "X0", "Old jail")],
        "hearing_types": [(1, "PLEA", "Plea")],
        "parties": [
            (party_id, "Pat", f"Person {party_id}")
            for party_id in (1, *(100 + case_id for case_id in CASES))
        ],
        "sessions": [(1, "N1", "Hon. Oak"), (2, "X0", None)],
        "cases": [
            (
                case_id,
                f"CM-2024-{99 - case_id:06}",
                100 + case_id,
                "CRIMINAL",
                TODAY - timedelta(case_id),
            )
            for case_id in CASES
        ],
        "case_parties": [
            (200 + case_id, case_id, 100 + case_id, "DEFENDANT") for case_id in CASES
        ]
        + [(300, 1, 1, "DEFENDANT")],
        "phones": [
            (phone_id, *phone)
            for phone_id, phone in enumerate([*phones, (1, "CELL", "2025550100")], 1)
        ],
        "hearings": [
            (hearing_id, *hearing) for hearing_id, hearing in enumerate(hearings, 1)
        ],
    }
