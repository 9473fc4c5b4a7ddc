"""Synthetic text and reference implementations for testing the corpus operators."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketbell.jobs import plain_sql
from docketbell.llm.set_join import TaskLimits
from tests.support import assert_same_rows

MAX_LONG = 2**63 - 1

# Low limits that split even small inputs into many buckets, slices and tiles.
SMALL_TASK_LIMITS = TaskLimits(
    bucket_postings=200, list_postings=25, tile_sets=7, tile_tokens=900
)

# Names that could collide with the operators' intermediate columns, plus some that need quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "node",
    "size",
    "rank",
    "line",
    "lines",
    "digest",
    "label",
    "start",
    "count",
    "a.b",
    "c d",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


class TextGenerator:
    """Generates synthetic text from random syllables."""

    def __init__(
        self,
        seed: int,
        syllables: str = "an be co dé fi gu ha jo ka lü mi no pa ri su te",
    ):
        self.rng = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.rng.choices(self._syllables, k=self.rng.randint(1, 5)))
            for _ in range(count)
        ]

    def phrase(self, word_count: int) -> str:
        return " ".join(self.words(word_count))

    def prose(self, sentence_count: int) -> str:
        terminators = self.rng.choices([". ", ".\n"], [3, 1], k=sentence_count)
        return "".join(
            self.phrase(self.rng.randint(4, 14)).capitalize() + terminator
            for terminator in terminators
        ).strip()

    def edited(self, text: str, edit_count: int) -> str:
        """Return the text with random word substitutions, deletions and insertions."""
        words = text.split(" ")
        for _ in range(edit_count):
            index = self.rng.randrange(len(words) + 1)
            words[index : index + self.rng.randint(0, 1)] = self.words(
                self.rng.randint(0, 1)
            )
        return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank, unusual and very long text, null and duplicate IDs, and a duplicate row."""
    generator = TextGenerator(99)
    texts = [
        None,
        "",
        " \n\t",
        "?!",
        "x",
        "\ufeff😀 é\u00a0É \x00",
        "w" * 3000,
        generator.prose(15_000),
    ]
    duplicate_row = (first_id + 50, generator.prose(8))
    id_edge_cases = [
        (None, generator.prose(8)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generator.prose(8)),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and the passthrough columns, coalesced to three partitions."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_ddl}"
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in PASSTHROUGH_COLUMNS})


def collect_checked_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that passthrough columns are unchanged and no internal columns leaked."""
    table = df.toArrow()
    assert not [name for name in table.column_names if name.startswith("_")]
    assert all(set(table[name].to_pylist()) <= {name} for name in PASSTHROUGH_COLUMNS)
    return [
        tuple(map(_normalize_value, row.values()))
        for row in table.select(columns).to_pylist()
    ]


def brute_force_groups(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's link count and the minimum ID in its connected component, comparing all row index pairs."""
    neighbours = [[] for _ in ids]
    for row in range(len(ids)):
        for other in filter(lambda candidate: is_linked(row, candidate), range(row)):
            neighbours[row].append(other)
            neighbours[other].append(row)
    component_ids = {}
    for row in range(len(ids)):
        component, stack = set(), [] if row in component_ids else [row]
        while stack:
            if (node := stack.pop()) not in component:
                component.add(node)
                stack += neighbours[node]
        component_ids |= dict.fromkeys(
            component,
            min(
                (ids[node] for node in component if ids[node] is not None), default=None
            ),
        )
    return [(len(neighbours[row]), component_ids[row]) for row in range(len(ids))]


def assert_job_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(plain_sql(job)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value
