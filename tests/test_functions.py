import random
import string
from datetime import UTC, date, datetime
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from docketbell.functions import dates
from docketbell.plans.quality.phones import parse_numbers
from docketbell.schema import PHONES
from tests.support import rows, settings


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_arithmetic_ignores_session_time_zone(spark, zone):
    dst_start = lit(date(2024, 3, 10))
    expected = [
        (dates.at_time(dst_start, 2, 30), datetime(2024, 3, 10, 2, 30)),
        (dates.at_time(dst_start, minute=510), datetime(2024, 3, 10, 8, 30)),
        (
            dates.shift_time(dates.day_start(dst_start), days=1, minutes=-1),
            datetime(2024, 3, 10, 23, 59),
        ),
        (dates.shift_days(dst_start, lit(-10).cast("bigint")), date(2024, 2, 29)),
        (dates.run_date(dates.day_start(dst_start)), date(2024, 3, 3)),
        (
            dates.wall_micros(dates.at_time(dst_start, 4))
            - dates.wall_micros(dates.at_time(dst_start, 1)),
            3 * dates.HOUR,
        ),
        (
            dates.court_date(lit(datetime(2024, 3, 6, 4, 59, tzinfo=UTC))),
            date(2024, 3, 5),
        ),
        (
            dates.court_time(lit(datetime(2024, 3, 10, 7, 0, tzinfo=UTC))),
            datetime(2024, 3, 10, 3, 0),
        ),
        (
            dates.court_time(lit(datetime(2023, 11, 5, 5, 30, tzinfo=UTC))),
            datetime(2023, 11, 5, 1, 30),
        ),
        (
            dates.court_time(lit(datetime(2023, 11, 5, 6, 30, tzinfo=UTC))),
            datetime(2023, 11, 5, 1, 30),
        ),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = rows(
            spark.range(1).select(
                *[column.alias(f"c{i}") for i, (column, _) in enumerate(expected)]
            )
        )
    assert actual == [tuple(value for _, value in expected)]


def test_current_court_date_matches_in_python_and_spark(spark):
    before = dates.court_today()
    assert (
        before
        <= spark.range(1).select(dates.court_date()).first()[0]
        <= dates.court_today()
    )


def test_parses_phone_numbers(spark):
    # Synthetic numbers from the range reserved for fictional use.
    expected = {
        "(202) 555-0100": ("valid", "+12025550100", None),
        "+12025550100": ("valid", "+12025550100", None),
        "1 202 555 0100 EXT. 012, ask for Pat": ("valid", "+12025550100", "012"),
        "202-555-0100\nx7": ("valid", "+12025550100", "7"),
        "202-555-0100 (aunt x7)": ("valid", "+12025550100", None),
        "  ": ("empty", None, None),
        "\t": ("placeholder", None, None),
        "000-000-0000": ("placeholder", None, None),
        "tel 202-555-0100": ("placeholder", None, None),
        "555-0100 x2": ("malformed", None, None),
        "102-555-0100": ("malformed", None, None),
        "202-555-01000": ("malformed", None, None),
    }
    phones_df = spark.createDataFrame(
        [(i, 1, "CELL", text) for i, text in enumerate(expected)], PHONES.ddl
    )
    assert [row[2:] for row in sorted(rows(parse_numbers(phones_df)))] == list(
        expected.values()
    )


def test_phone_parsing_matches_python_reference_on_random_input(spark):
    def reference_parse(text):
        prefix = "".join(takewhile(lambda char: char not in string.ascii_letters, text))
        digits = "".join(char for char in prefix if char in string.digits)
        national = digits.removeprefix("1")
        if len(national) != 10 or national[0] in "01":
            return (
                (
                    "malformed"
                    if digits.strip("0")
                    else "placeholder" if text.strip(" ") else "empty"
                ),
                None,
                None,
            )
        suffix = text[len(prefix) :].lower()
        after_marker = (
            suffix[3:]
            if suffix.startswith("ext")
            else suffix[1:] if suffix.startswith("x") else ""
        )
        extension = "".join(
            takewhile(string.digits.__contains__, after_marker.lstrip(". "))
        )
        return ("valid", f"+1{national}", extension or None)

    rng = random.Random(7)
    noise = [
        "",
        "",
        "",
        " ",
        ".",
        "-",
        "\n",
        "\xa0",
        "é",
        "５",
        "0",
        "1",
        "x",
        "X",
        "ext",
        "eXt. ",
        "e",
        "42",
    ]
    entries = [
        "{}{}202{}555{}0100{}{}{}{}".format(*rng.choices(noise, k=8))
        for _ in range(6000)
    ]
    entries += ["".join(rng.choices(noise, k=3)) for _ in range(1000)]
    phones_df = spark.createDataFrame(
        [(i, 1, "CELL", text) for i, text in enumerate(entries)], PHONES.ddl
    )
    assert [row[2:] for row in sorted(rows(parse_numbers(phones_df)))] == list(
        map(reference_parse, entries)
    )
