"""Tests for the pseudonymized development copy. All names and phone numbers here are synthetic."""

import re
from collections import defaultdict
from itertools import product
from math import ceil
from string import ascii_uppercase

import pytest

from docketbell.functions.stand_ins import PRESERVED_WORDS, pseudonymize_name
from docketbell.plans.loading.development import build_development_copy, publish_copy
from docketbell.plans.loading.inserts import append_rows
from docketbell.schema import PARTIES, STORED
from docketbell.sources.database import Database
from tests.support import assert_same_rows, list_data_files, rows, write_tables

NAMES = [
    "",
    " ",
    "McKay",
    "MCKAY, ann  Jr.",
    "fnu LNU",
    "O'Neil-iii\nIVY",
    "JosÃ©",
    "José",
    "Łukasz Nguyễn",
]
NAMES += ["Иван ЁЖ", "王 さくら 민준", "محمد", "ıſK𠮷😀", "aka Lee " * 500]
NUMBERS = [
    "",
    "NULL",
    "000-000-0000",
    "202-345",
    "(202) 345-6789",
    "+1 202.345.6789 x22",
    "12023456789",
    "1202345678",
]
NUMBERS += [
    "2023456789 / 2023456789",
    "call 2023456789",
    "2\n0 2 3 4 5 6 7 8 0 \\ $ or 3034567890",
    "٢2113456789",
]


def assert_names_pseudonymized(pairs):
    pseudonyms = {}
    for old, new in pairs:
        assert len(old) == len(new)
        for token in re.finditer("(?s)([A-Za-z]+)|.", old):
            before, after = token[0], new[token.start() : token.end()]
            if token[1]:
                assert re.fullmatch(
                    "".join(
                        "[A-Z]" if letter.isupper() else "[a-z]" for letter in before
                    ),
                    after,
                )
                assert (before == after) == (before.upper() in PRESERVED_WORDS)
                assert (
                    pseudonyms.setdefault(before.upper(), after.upper())
                    == after.upper()
                )
            elif before.isalpha() and before > "\xff":
                assert after.isalpha() and after > "\xff" and after != before
            else:
                assert after == before
    assert len(pseudonyms) - len(set(pseudonyms.values())) <= min(
        len(PRESERVED_WORDS), ceil(len(pseudonyms) / 20)
    )


def assert_numbers_pseudonymized(entries):
    pseudonyms, by_party = {}, defaultdict(set)
    for party_id, old, new in entries:
        positions = [
            digit.start()
            for digit in re.finditer("[0-9]", re.match("[^A-Za-z]*", old)[0])
        ]
        positions = (
            positions[-10:]
            if re.fullmatch("1?[2-9][0-9]{9}", "".join(old[i] for i in positions))
            else []
        )
        assert new == "".join(
            new[i] if i in positions else re.sub("[2-9]", "1", char)
            for i, char in enumerate(old)
        )
        if positions:
            before, after = ("".join(text[i] for i in positions) for text in (old, new))
            assert (
                re.fullmatch("[2-9][0-9]{2}55501[0-9]{2}", after)
                and pseudonyms.setdefault(before, after) == after
            )
            by_party[party_id].add(before)
    assert sum(
        len({pseudonyms[n] for n in numbers}) < len(numbers)
        for numbers in by_party.values()
    ) <= ceil(len(by_party) / 100)


def assert_pseudonymized_copy(spark, data_dir, out_dir):
    source_db = Database(spark, data_dir)
    dev_db = Database(spark, out_dir)
    for spec in STORED:
        assert_same_rows(
            *(
                db[spec.name].drop("first_name", "last_name", "phone_number")
                for db in (dev_db, source_db)
            )
        )
    parties = zip(sorted(rows(source_db.parties)), sorted(rows(dev_db.parties)))
    assert_names_pseudonymized(
        pair for old, new in parties for pair in zip(old[1:], new[1:])
    )
    phones = zip(sorted(rows(source_db.phones)), sorted(rows(dev_db.phones)))
    assert_numbers_pseudonymized((old[1], old[3], new[3]) for old, new in phones)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    parties = [(key, name, name.upper()) for key, name in enumerate(NAMES)]
    phones = [(key, 1, "CELL", number) for key, number in enumerate(NUMBERS)]
    return write_tables(tmp_path_factory.mktemp("odd"), parties=parties, phones=phones)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_pseudonymizes_only_names_and_phone_numbers_preserving_format(
    spark, request, tables, out_dir
):
    data_dir = request.getfixturevalue(tables)
    result_df = build_development_copy(spark, data_dir, out_dir=out_dir)
    assert_pseudonymized_copy(spark, data_dir, out_dir)
    dev_db = Database(spark, out_dir)
    parties = [
        ("parties", row[0], *row, None, None, None) for row in rows(dev_db.parties)
    ]
    phones = [
        ("phones", key, party_id, None, None, key, *entry)
        for key, party_id, *entry in rows(dev_db.phones)
    ]
    assert_same_rows(result_df, parties + phones)


def test_short_word_pseudonyms_rarely_collide_and_depend_on_key(spark):
    words = [
        ("".join(letters),)
        for length in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=length)
    ]
    pseudonym_cols = [
        pseudonymize_name("name", key).alias(key) for key in ("one", "two")
    ]
    actual = rows(
        spark.createDataFrame(words, "name string").select("name", *pseudonym_cols)
    )
    assert_names_pseudonymized((name, pseudonym) for name, pseudonym, _ in actual)
    assert sum(first == second for _, first, second in actual) < len(actual) / 100


def test_rerun_overwrites_copy_with_same_pseudonyms(spark, odd_dir, out_dir):
    first_run = rows(build_development_copy(spark, odd_dir, out_dir=out_dir))
    append_rows(
        Database(spark, out_dir),
        "parties",
        [{"first_name": "Pat", "last_name": "Trial"}],
    )
    assert_same_rows(build_development_copy(spark, odd_dir, out_dir=out_dir), first_run)


def test_publish_rejects_dialable_numbers(spark, odd_dir, out_dir):
    with pytest.raises(ValueError, match="5 dialable numbers"):
        publish_copy(Database(spark, odd_dir), Database(spark, out_dir))
    assert not list_data_files(out_dir)


def test_refuses_to_overwrite_non_development_database(spark, odd_dir, out_dir):
    Database(spark, odd_dir).working_copy(out_dir, [PARTIES])
    files = list_data_files(out_dir)
    with pytest.raises(ValueError, match="no development copy"):
        build_development_copy(spark, odd_dir, out_dir=out_dir)
    assert list_data_files(out_dir) == files
