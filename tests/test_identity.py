import random
import string
import unicodedata
from docketbell.plans.identity.parties import merge_duplicate_parties
from docketbell.plans.identity.spelling import similar_party_names
from docketbell.sources.database import Database
from docketbell.sources.storage import stage
from tests.support import assert_matches_sql, assert_same_rows, rows, write_tables


def to_mojibake(text: str) -> str:
    """Deliberately corrupt a synthetic name by decoding its UTF-8 bytes as Latin-1."""
    return text.encode("utf-8").decode("latin-1")


def test_fuzzy_match_finds_edit_at_any_position_in_short_and_long_names(
    spark, tmp_path
):
    rng = random.Random(5)
    long_name = "".join(rng.choices(string.ascii_uppercase, k=1200))
    names = ["".join(rng.choices("ABC", k=rng.randint(1, 5))) for _ in range(300)]
    names += [
        long_name,
        long_name[1:],
        long_name + "Q",
        long_name[:900] + long_name[901:],
        long_name[2:-1],
    ]
    data_dir = write_tables(
        tmp_path, parties=[(key, "", name) for key, name in enumerate(names)]
    )
    assert (
        assert_matches_sql(
            similar_party_names(spark, data_dir), similar_party_names, data_dir
        )
        == 498
    )


def test_party_merge_updates_foreign_keys_in_every_table(spark, tmp_path, out_dir):
    # Synthetic parties: 1, 2 and 3 are duplicates linked transitively by phone number; 4 only shares a number.
    numbers = [
        (1, "2025550101"),
        (2, "(202) 555-0101"),
        (2, "2025550102"),
        (3, "2025550102"),
        (4, "2025550102"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        parties=[
            (1, "Ana", "Vell"),
            (2, "", "VELL, ANA"),
            (3, "ana ", "vell"),
            (4, "Bo", "Vell"),
        ],
        phones=[
            (key, party, "HOME", number) for key, (party, number) in enumerate(numbers)
        ],
        cases=[(1, "A", 3, "CIVIL", None)],
        case_parties=[
            (1, 1, 2, "WITNESS"),
            (2, 1, 3, "DEFENDANT"),
            (3, 1, 4, "PLAINTIFF"),
            (4, 2, 77, "WITNESS"),
        ],
    )
    links_df = merge_duplicate_parties(spark, data_dir, out_dir=out_dir)
    merged_db = Database(spark, out_dir)
    assert_same_rows(
        links_df,
        [
            (1, 1, 1, "WITNESS", True),
            (3, 1, 4, "PLAINTIFF", False),
            (4, 2, 77, "WITNESS", False),
        ],
    )
    assert_same_rows(spark.read.parquet(f"{out_dir}/party_map"), [(2, 1), (3, 1)])
    assert_same_rows(merged_db.parties, [(1, "Ana", "Vell"), (4, "Bo", "Vell")])
    assert sorted(rows(merged_db.phones, "party_id")) == [(1,)] * 4 + [(4,)]
    assert rows(merged_db.cases, "first_defendant_id") == [(1,)]
