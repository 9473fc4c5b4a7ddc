"""Small tables of edge-case test data. All names, numbers and replies are synthetic.

Values are sampled from small pools, so ties, duplicates and missing parents are common, and sampling is skewed toward
each pool's first value. Keys can be negative or exceed 32 bits, and timestamps fall on midnights and DST transitions.
"""

import random
from datetime import UTC, date, datetime, timedelta

from docketbell.schema import LOADABLE

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf\r",
    "NULL",
    "\\N",
    "back\\",
    "😀",
    "\uffee",
]
# Includes intentionally malformed names.
FIRST_NAMES = [
    "Ana",
    "ANA",
    "ana  maria",
    "Anna",
    "",
    "FNU",
    "fnu x",
    "Zoë",
    "Zoe\u0308",
    "ZoÃ«",
    "\tBo\xa0",
    "Велко",
]
LAST_NAMES = [
    "Vell",
    "VELL jr.",
    "Vel",
    "Vell, Ana",
    "Vell , , III",
    "LNU",
    "Jr",
    ", SR",
    "Voß",
    "Vall",
    "",
    "Vell,IV",
]
PHONE_TYPES = [
    "CELL",
    "MOBILE",
    "CELL",
    "Cell",
    " cell phone ",
    "HOME",
    "",
    "CELL ",
    "MOBILE\t",
]
PHONE_FORMS = [
    "202-555-01{}",
    "(202) 555-01{}",
    "+120255501{}",
    "20255501{} Ext. 07",
    "202.555.01{}x",
    "20255501{}\nx 5",
]
BAD_PHONES = [
    "000-000-0000",
    "55501",
    "1202555010",
    "１２３",
    "call 202-555-0100",
    "202555010012025550100",
    *EDGE_CASE_TEXTS,
]
ROOMS = ["A1", "A2", "A3", "B1", "a1", " A2", "", "Z9"]
ROLES = ["DEFENDANT", " defendant ", "PLAINTIFF", "WITNESS", ""]
NEAR_COMMANDS = ["STOP", " stop ", "Start", "stop please", "STOP\n"]
REPLIES = [*NEAR_COMMANDS, "yes", "where is it", "wrong number", "no", "??", "", None]
INTENTS = [None, None, "confirm", "question", "reschedule", "opt_in", "something else"]
DAYS = [date(2024, 3, day) for day in (12, 10, 4, 5, 6, 8, 9, 11, 13)] + [
    date(2023, 11, 5),
    date(2024, 1, 31),
]
MINUTES_OF_DAY = [540, 0, 90, 150, 599, 600, 660, 1410]
TIMESTAMPS = [
    datetime(2024, 2, 26, 4, 30, tzinfo=UTC),
    datetime(2024, 3, 10, 6, tzinfo=UTC),
    datetime(2023, 11, 5, 5, tzinfo=UTC),
]
GAP_MINUTES = [0, 30, 60, 61, 90, 120, 168 * 60, 169 * 60]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table, guaranteeing only the not-null and uniqueness constraints."""
    rng = random.Random(seed)

    def skewed_choice(pool):
        return pool[0] if rng.random() < 0.3 else rng.choice(pool)

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def make_keys(count):
        return rng.sample([*range(-2, count), 2**40, 2**53 + 1, 2**62], count + 5)

    def make_jitter():
        return timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, -3000]))

    def make_start_time():
        return (
            datetime.combine(skewed_choice(DAYS), datetime.min.time())
            + timedelta(minutes=skewed_choice(MINUTES_OF_DAY))
            + make_jitter()
        )

    def make_timestamp():
        return (
            skewed_choice(TIMESTAMPS)
            + timedelta(minutes=rng.choice(GAP_MINUTES))
            + make_jitter()
        )

    def make_phone_number():
        return (
            skewed_choice(BAD_PHONES)
            if rng.random() < 0.3
            else rng.choice(PHONE_FORMS).format(skewed_choice(phone_suffixes))
        )

    def make_case_number():
        serial = f"{rng.randrange(30):06}"
        variants = [
            f"CM-2024-{serial}",
            f"24CM{serial}",
            f" cm-2024-{serial} ",
            f"CM-2024-{serial}\n",
            rng.choice(EDGE_CASE_TEXTS),
        ]
        return rng.choice(variants)

    def sample_distinct(count, generate):
        values = {}
        while len(values) < count:
            values[generate()] = None
        return list(values)

    def add_duplicates(records):
        return rng.sample(
            records + rng.choices(records, k=len(records) // 5),
            len(records) + len(records) // 5,
        )

    # The last five IDs of each kind are dangling foreign keys: referenced but never stored.
    phone_suffixes = [f"{suffix:02}" for suffix in range(10)]
    party_ids = make_keys(60)
    session_ids = make_keys(20)
    case_ids = make_keys(50)
    type_ids = make_keys(12)
    link_ids = make_keys(100)
    phone_ids = make_keys(150)
    hearing_ids = make_keys(400)
    filing_dates = [
        date(2024, 3, 1),
        date(2024, 2, 29),
        date(2024, 3, 20),
        date(1900, 1, 1),
        None,
    ]
    column_generators = {
        "party_id": lambda: skewed_choice(party_ids),
        "first_name": lambda: skewed_choice(FIRST_NAMES),
        "last_name": lambda: skewed_choice(LAST_NAMES),
        "session_id": lambda: skewed_choice(session_ids),
        "room_code": lambda: rng.choice(ROOMS),
        "judge_name": lambda: skewed_choice(
            ["Hon. Oak", " hon. oak ", "Hon. Elm", "", " ", None]
        ),
        "case_id": lambda: skewed_choice(case_ids),
        "case_number": make_case_number,
        "first_defendant_id": lambda: skewed_choice(party_ids),
        "case_type": lambda: skewed_choice(["CRIMINAL", "TRAFFIC", *EDGE_CASE_TEXTS]),
        "filed_date": lambda: skewed_choice(filing_dates),
        "connection_type": lambda: skewed_choice(ROLES),
        "phone_type": lambda: skewed_choice(PHONE_TYPES),
        "phone_number": make_phone_number,
        "hearing_type_id": lambda: skewed_choice(type_ids[:-4]),
        "start_at": make_start_time,
    }

    def sample_values(*columns):
        return tuple(column_generators[column]() for column in columns)

    hearing_columns = ("case_id", "session_id", "hearing_type_id", "start_at")
    parties = [
        (key, *sample_values("first_name", "last_name")) for key in party_ids[:-7]
    ]
    parties += [(key, "FNU", "LNU") for key in party_ids[-7:-5]]
    cases = [
        (key, number, *sample_values("first_defendant_id", "case_type", "filed_date"))
        for key, number in zip(case_ids, sample_distinct(50, make_case_number))
    ]
    links = [(case[0], case[2]) for case in cases[:-4]] + sample_distinct(
        45, lambda: sample_values("case_id", "party_id")
    )
    hearings = [(key, *sample_values(*hearing_columns)) for key in hearing_ids[:-5]]
    stored_hearings = {hearing[0]: hearing[1:] for hearing in hearings}
    hot_hearing_ids = hearing_ids[-60:]

    def make_series(key):
        start_date = skewed_choice(DAYS)
        date_range = (start_date, start_date + timedelta(rng.choice([0, 3, 14, -1])))
        recurrence = (
            skewed_choice([1, None, 7, 0, -1, 2**31 - 1]),
            skewed_choice([*MINUTES_OF_DAY, 1439, 1440, -1]),
        )
        return (
            key,
            *[
                maybe_null(value, 0.03)
                for value in (
                    *sample_values(*hearing_columns[:3]),
                    *date_range,
                    *recurrence,
                )
            ],
        )

    key_pools = (party_ids, session_ids, case_ids, phone_ids, link_ids, hearing_ids)
    keys_by_table = {spec.name: pool for spec, pool in zip(LOADABLE, key_pools)}

    def make_load_row(key):
        spec = rng.choice(LOADABLE)
        row = {
            column: maybe_null(generate(), 0.02 if column in spec.columns else 0.8)
            for column, generate in column_generators.items()
        }
        for column in spec.parents:
            if column != "hearing_type_id" and rng.random() < 0.3:
                row[column] = rng.randrange(1000, 1030)
        row[spec.key] = rng.choice(
            [
                None,
                None,
                rng.choice(keys_by_table[spec.name]),
                *rng.choices(range(1000, 1030), k=2),
            ]
        )
        if spec.name == "cases" and rng.random() < 0.8:
            row["case_number"] = f"NEW-{key}"
        row |= {column: None for column in spec.defaults if rng.random() < 0.4}
        omitted = [
            column
            for column in spec.columns
            if rng.random() < (0.9 if row[column] is None else 0.1)
        ]
        return row | {
            "row_id": key,
            "batch_id": rng.randrange(90),
            "received_at": make_timestamp(),
            "target_table": (
                spec.name
                if rng.random() < 0.95
                else rng.choice(["Cases", "hearing_types", "refused", ""])
            ),
            "omitted_columns": omitted
            + rng.choice([[], [], [None], [spec.key.upper()]]),
        }

    def make_hearing_change(key):
        hearing_id = skewed_choice(hot_hearing_ids)
        state = sample_values(*hearing_columns)
        if hearing_id in stored_hearings and rng.random() < 0.5:
            state = tuple(
                new if rng.random() < 0.2 else old
                for old, new in zip(stored_hearings[hearing_id], state)
            )
        kind = skewed_choice(["update", "insert", "delete", "delete", "Update"])
        return (
            key,
            hearing_id,
            kind,
            make_timestamp(),
            make_timestamp(),
            *[maybe_null(value, 0.03) for value in state],
        )

    def make_message_event(key):
        kind = rng.choice(
            [
                "queued",
                "queued",
                "sent",
                "sent",
                "delivered",
                "failed",
                "reply",
                "reply",
                "bounced",
            ]
        )
        occurred_at = make_timestamp()
        received_at = (
            occurred_at + timedelta(minutes=skewed_choice(GAP_MINUTES)) + make_jitter()
        )
        metadata = (
            maybe_null(skewed_choice(hot_hearing_ids)),
            maybe_null(skewed_choice(phone_ids)),
            skewed_choice(["blocked", "landline", None]),
        )
        e164 = f"+120255501{skewed_choice(phone_suffixes)}"
        message_id = skewed_choice(range(120))
        reply = (skewed_choice(REPLIES[::-1]), skewed_choice(INTENTS))
        return (
            key,
            message_id,
            kind,
            e164,
            occurred_at,
            received_at,
            *metadata,
            *reply,
        )

    rooms = [
        ("A1", "Main hall"),
        ("A2", "Main hall"),
        ("A3", ""),
        ("B1", 'Annex, "east"\nwing '),
        ("b1", "Basement"),
    ]
    other_codes = [("CaseType", "TRAFFIC", "Traffic"), ("PhoneType", "CELL", "")]
    near_miss_codes = [("COURTROOM", "Z9", "Retired"), ("CaseType", "A1", "Appeal")]
    return {
        "lookups": [("CourtRoom", *room) for room in rooms]
        + other_codes
        + near_miss_codes,
        "hearing_types": [
            (key, f"T{key}", rng.choice(["Plea", "Plea", "Trial", ""]))
            for key in type_ids[:-5]
        ],
        "parties": parties,
        "sessions": [
            (key, *sample_values("room_code", "judge_name")) for key in session_ids[:-5]
        ],
        "cases": cases,
        "case_parties": [
            (key, *link, skewed_choice(ROLES))
            for key, link in zip(link_ids, dict.fromkeys(links))
        ],
        "phones": [
            (key, *sample_values("party_id", "phone_type", "phone_number"))
            for key in phone_ids[:-5]
        ],
        "hearings": hearings,
        "hearing_series": [make_series(key) for key in make_keys(80)],
        "load_rows": [make_load_row(key) for key in make_keys(500)],
        "hearing_changes": add_duplicates(
            [make_hearing_change(key) for key in make_keys(200)]
        ),
        "message_events": add_duplicates(
            [make_message_event(key) for key in make_keys(600)]
        ),
    }
