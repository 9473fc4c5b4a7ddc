"""Partition sizing by row count. This affects where rows are processed and never changes a result.

Spark sizes partitions by compressed bytes, up to a fixed limit. Hearings take at least ten times that space in a
sort or hash table, so steps that process the whole calendar derive their partition count from its row count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from docketbell.settings import TASK_ROWS

# Approximate number of rows sampled from a group that exactly fills one task.
_SAMPLES_PER_TASK = 1000


def choose_partition_count(df: DataFrame) -> int:
    """Return a partition count that bounds the rows per task and keeps all cores busy. Triggers `df.count()`."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(ceil(df.count() / _max_rows_per_task(df) / cores), 1)


def groups_fit_tasks(df: DataFrame, keys: Sequence[str], id_col: str) -> bool:
    """Estimate whether every group fits in one task, sampling rows by a hash of `id_col`."""
    max_rows = _max_rows_per_task(df)
    sample_interval = max(max_rows // _SAMPLES_PER_TASK, 1)
    sample_counts = (
        df.where(xxhash64(id_col) % sample_interval == 0).groupBy(*keys).count()
    )
    return sample_counts.where(col("count") * sample_interval > max_rows).isEmpty()


def _max_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS, "500000"))
