import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc, isnull, lit, when, zeroifnull

from docketbell.operators import automaton, constraints, ordering
from docketbell.operators.components import connected_components
from docketbell.operators.keys import assign_keys, key_high_water_mark
from docketbell.operators.ordering import OrderedGroups, number_rows, top_n_per_group
from docketbell.operators.quantiles import exact_percentiles
from docketbell.operators.schedules import expand_schedule
from docketbell.schema import CASES, LOOKUPS
from docketbell.settings import HOT_GROUP_ROWS
from docketbell.sources.database import Database
from tests.support import assert_same_rows, rows, settings


@pytest.fixture(scope="module")
def readings():
    """Return ordered (group, step, value) rows with two hot keys, one of them null, and long runs of null values."""
    rng = random.Random(1)
    sizes = {None: 300, "hot": 900, **{f"g{i}": rng.randint(1, 9) for i in range(60)}}
    return [
        (g, step, rng.randrange(9) if rng.random() < 0.03 else None)
        for g, n in sizes.items()
        for step in range(n)
    ]


@pytest.fixture(scope="module")
def shuffled(spark, readings):
    return spark.createDataFrame(
        random.Random(2).sample(readings, len(readings)),
        "g string, step int, value int",
    )


def test_rows_are_numbered_per_group(shuffled, readings):
    assert_same_rows(
        number_rows(shuffled, ["g"], ["step"], "n"),
        [(*row, row[1] + 1) for row in readings],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, ordering.MAX_BROADCAST_BYTES])
def test_row_numbers_are_consecutive_and_ordered_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BYTES", broadcast_bytes)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(
            spark.range(5000).repartition(7), [], [desc("id")], "n"
        )
    assert rows(numbered_df) == [(5000 - n, n) for n in range(1, 5001)]


@pytest.mark.parametrize("limit", [1000, 2])
def test_top_n_is_independent_of_window_group_limit_threshold(
    spark, shuffled, readings, limit
):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit}):
        top_df = top_n_per_group(shuffled, ["g"], ["step"], 3, "n")
        assert_same_rows(top_df, [(*row, row[1] + 1) for row in readings if row[1] < 3])


@pytest.mark.parametrize("hot_rows", [50, 10_000])
def test_running_values_match_python_reference(spark, shuffled, readings, hot_rows):
    def previous_non_null(values):
        return list(
            accumulate(
                [None, *values], lambda last, value: last if value is None else value
            )
        )[:-1]

    expected = []
    for _, group in groupby(readings, lambda row: row[0]):
        group = list(group)
        values = [row[2] for row in group]
        window_values = zip(
            accumulate(value or 0 for value in values),
            previous_non_null(values),
            previous_non_null(values[::-1])[::-1],
        )
        expected += [row + extra for row, extra in zip(group, window_values)]

    with settings(spark, {HOT_GROUP_ROWS: hot_rows}):
        groups = OrderedGroups.of(shuffled, ["g"], ["step"])
    value = col("value")
    result = (
        groups.total("total", zeroifnull(value))
        .previous("before", value)
        .following("after", value)
    )
    assert_same_rows(result.rows(), expected)


def test_hot_groups_are_split_into_small_slices(spark, shuffled):
    with settings(spark, {HOT_GROUP_ROWS: 50}):
        groups = OrderedGroups.of(shuffled, ["g"], ["step"])
    assert max(Counter(rows(groups.sliced, "_slice")).values()) < 150
    assert max(Counter(rows(groups.ordinary, "g")).values()) < 10


def test_percentiles_are_exact(spark):
    histogram = spark.createDataFrame(
        [("a", v, 1) for v in range(1, 21)]
        + [("b", 3, 9), ("b", 8, 1), ("b", None, 50)]
    )
    result = exact_percentiles(
        histogram.toDF("g", "v", "count"), ["g"], "v", {"p50": 50, "p90": 90, "p95": 95}
    )
    assert_same_rows(result, [("a", 10, 18, 19), ("b", 3, 3, 8)])


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = list(range(-50, 250))
    star = list(range(2**40, 2**40 + 500))
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        (900, 901),
        (901, 900),
        (7000, 7000),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, [900, 901])
        for node in component
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_state_machine_reduces_large_groups_in_chunks(shuffled, readings, monkeypatch):
    monkeypatch.setattr(automaton, "FAN_IN", 7)
    rotate, swap = [1, 2, 3, 4, 0], [1, 0, 2, 3, 4]
    expected = {}
    for group, _, value in readings:
        expected[group] = (rotate if value is None else swap)[expected.get(group, 0)]
    transition = when(isnull("value"), lit(rotate)).otherwise(lit(swap))
    assert (
        dict(
            rows(automaton.final_states(shuffled, ["g"], ["step"], transition, "state"))
        )
        == expected
    )


def test_expand_schedule_includes_endpoints_and_skips_invalid_schedules(spark):
    start_date = date(2024, 2, 28)
    spans = [
        (1, 2, 1),
        (2, 13, 7),
        (3, 5000, 2),
        (4, 0, 9),
        (5, -1, 1),
        (6, 5, 0),
        (7, -5, -1),
        (8, 5, None),
    ]
    schedules = spark.createDataFrame(
        [
            (key, start_date, start_date + timedelta(days), step)
            for key, days, step in spans
        ]
    )
    expanded_df = expand_schedule(
        schedules.toDF("key", "first", "last", "step"), "first", "last", col("step")
    )
    expected = [
        (key, start_date + timedelta(day))
        for key, days, step in spans[:4]
        for day in range(0, days + 1, step)
    ]
    assert_same_rows(expanded_df.select("key", "day"), expected)


def test_generated_keys_start_after_existing_and_supplied_keys(spark):
    new_df = spark.createDataFrame(
        [(None, "b"), (70, "x"), (None, "a")], "id bigint, name string"
    )
    keyed_df = assign_keys(
        new_df,
        "id",
        isnull("id"),
        key_high_water_mark("id", spark.range(50), new_df),
        ["name"],
    )
    assert_same_rows(keyed_df, [(70, "x"), (71, "a"), (72, "b")])


def test_reports_each_constraint_violation_type(spark, scenario_dir):
    cases = [
        (1, "A", 101, "", None),
        (2, "A", 101, "CIVIL", None),
        (3, "A ", 101, "CIVIL", None),
        (4, "B", 101, "CIVIL", None),
        (4, "C", 999, "CIVIL", None),
        (5, "D", 999, "CIVIL", None),
        (6, None, 999, "CIVIL", None),
        (None, None, 101, "CIVIL", None),
    ]
    cases = spark.createDataFrame(cases, CASES.ddl)
    violations = constraints.find_constraint_violations(
        cases, CASES, Database(spark, scenario_dir)
    )
    assert dict(rows(violations)) == {
        2: "unique",
        4: "primary_key",
        5: "foreign_key",
        6: "not_null",
        None: "not_null",
    }
    assert rows(constraints.count_nulls(cases, ["case_number", "case_type"])) == [
        ("case_number", 2),
        ("case_type", 0),
    ]


def test_composite_key_uniqueness_uses_all_key_columns(spark):
    lookups = spark.createDataFrame([("Room", "A", ""), ("Hall", "A", "")], LOOKUPS.ddl)
    constraints.require_valid(lookups, LOOKUPS)
    with pytest.raises(constraints.ConstraintError, match="primary_key"):
        constraints.require_valid(lookups.union(lookups), LOOKUPS)


def test_defaults_apply_only_to_missing_columns(spark):
    missing_columns_df = constraints.conform_to_schema(
        spark.createDataFrame([(1,)], "CASE_ID int"), CASES
    )
    explicit_null_df = constraints.conform_to_schema(
        spark.createDataFrame([(None,)], "case_type string"), CASES
    )
    assert rows(missing_columns_df) == [(1, None, None, "CRIMINAL", None)]
    assert rows(explicit_null_df, "case_type") == [(None,)]
    with pytest.raises(ValueError, match="no column id"):
        constraints.conform_to_schema(spark.range(1), CASES)
