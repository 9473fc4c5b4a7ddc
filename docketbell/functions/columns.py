"""Helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(column) for column in columns)


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`. The result is exact, including for negative values."""
    return number - pmod(number, lit(step))


def rows_of(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator for `select` that explodes each row into one row per record of columns or literals."""
    return inline(
        array(
            *[
                struct(*[lit(v).alias(name) for name, v in record.items()])
                for record in records
            ]
        )
    )
