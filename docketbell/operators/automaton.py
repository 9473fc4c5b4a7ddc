"""Finite state machine evaluation over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from docketbell.operators.ordering import OrderedGroups

FAN_IN = 10_000


def final_states(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    move: Column,
    output_col: str,
) -> DataFrame:
    """Return each group's final state after applying its rows' transitions in order, starting from state 0.

    `move` is each row's transition array: the next state, indexed by the current state. Transitions compose, so
    chunks of `FAN_IN` rows are reduced independently of their start state, then combined in a tree aggregation.
    Three levels cover a trillion rows in one group with no list longer than `FAN_IN`.
    """
    numbered = OrderedGroups.of(df, keys, order).total("position", lit(1)).rows()
    transitions = numbered.select(*keys, "position", move.alias("move"))
    for _ in range(2):
        chunk_id = floor(col("position") / FAN_IN).alias("stretch")
        transitions = _compose_transitions(
            transitions, *keys, chunk_id
        ).withColumnRenamed("stretch", "position")
    return _compose_transitions(transitions, *keys).select(
        *keys, col("move")[0].alias(output_col)
    )


def _compose_transitions(df: DataFrame, *keys: Column | str) -> DataFrame:
    steps = df.groupBy(*keys).agg(
        sort_array(collect_list(struct("position", "move")))["move"].alias("steps")
    )
    identity = sequence(lit(0), size(col("steps")[0]) - 1)
    composed = aggregate(
        "steps",
        identity,
        lambda states, step: transform(states, lambda state: step[state]),
    )
    return steps.withColumn("move", composed).drop("steps")
