"""Running NumPy code on the Arrow batches of a Spark task. Results are given as columns by name."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketbell.llm.arrays import run_starts, slices_by_weight
from docketbell.llm.words import text_chunks

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterable[pa.RecordBatch]
Value = TypeVar("Value")


def text_udf(function: Callable[..., Columns], fields: str) -> Callable[..., Column]:
    """A struct-valued function of a text column and any others, which is called on chunks of whole texts."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def in_chunks(*columns):
        parts = text_chunks(
            *(column for column in columns if column.type == columns[0].type)
        )
        results = (function(*(column[part] for column in columns)) for part in parts)
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    in_chunks.__name__ = function.__name__
    # The result is repeatable; the flag only keeps Catalyst from copying the call into each filter that uses it.
    return arrow_udf(in_chunks, fields).asNondeterministic()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], fields: str
) -> DataFrame:
    """Stream each partition through a generator."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def typed(batches):
        return (pa.record_batch(result, schema) for result in function(batches))

    typed.__name__ = function.__name__
    return rows.mapInArrow(typed, fields)


def map_groups(
    groups: GroupedData, function: Callable[[pa.RecordBatch], Columns], fields: str
) -> DataFrame:
    """Pass each group, whose size the caller has bounded, to a function as one batch."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def typed(group):
        return pa.table(function(pa.concat_batches(group.to_batches())), schema=schema)

    typed.__name__ = function.__name__
    return groups.applyInArrow(typed, fields)


def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Cut batches into chunks by the size of their `text` column."""
    return (batch[part] for batch in batches for part in text_chunks(batch["text"]))


def rebatch_by_key(batches: Batches, key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `key` so that each holds whole groups: about `rows` rows, or a single group."""
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        starts = run_starts(batch[key].to_numpy())
        yield from (
            batch[starts[part.start] : starts[part.stop]]
            for part in slices_by_weight(np.diff(starts), rows)
        )
        unfinished = [batch[starts[-1] :]]
    yield from unfinished


def worker_singleton(
    spark: SparkSession, create: Callable[[], Value]
) -> Callable[[], Value]:
    """A value, such as a cache, that each Python worker creates once and keeps from one task of a job to the next."""
    holder = spark.sparkContext.broadcast([])

    def get() -> Value:
        if not holder.value:
            holder.value.append(create())
        return holder.value[0]

    return get
