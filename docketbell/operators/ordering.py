"""Skew-tolerant ordered calculations that avoid shuffling a whole group into one task, as a plain window would."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from docketbell.functions.columns import ColumnOrName
from docketbell.operators.joins import join_groups
from docketbell.settings import HOT_GROUP_ROWS
from docketbell.sources.storage import stage, stage_sorted, get_staged_bytes

MAX_BROADCAST_BYTES = 8 << 20

_SLICE = "_slice"


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from 1. Suited to a few large groups; empty `keys` means one group.

    A distributed sort splits the rows into balanced range partitions, each numbered locally. A cumulative sum of
    row counts, over a table with one row per group and partition, gives the offset to add to each local number.
    The result is sorted by `keys` and row number. `tasks` sets the partition count; by default Spark chooses it.
    """
    if not keys:
        return number_rows(
            rows.withColumn("_all", lit(0)), ["_all"], order, name, tasks
        ).drop("_all")
    id_cols = {_SLICE: spark_partition_id(), "_serial": monotonically_increasing_id()}
    sort_cols = [*keys, *order]
    sorted_df = (
        rows.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols)
        if tasks
        else rows.orderBy(*sort_cols)
    )
    indexed = stage_sorted(sorted_df.withColumns(id_cols))
    slice_stats = indexed.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy(_SLICE))
    offsets = stage(
        slice_stats.select(
            *keys, _SLICE, (cumulative_count - col("last_serial")).alias("_shift")
        )
    )
    if get_staged_bytes(offsets) <= MAX_BROADCAST_BYTES:
        with_offsets = join_groups(indexed, broadcast(offsets), [*keys, _SLICE])
    else:
        with_offsets = join_groups(indexed, offsets, [*keys, _SLICE]).orderBy("_serial")
    return with_offsets.withColumn(name, col("_serial") + col("_shift")).drop(
        *id_cols, "_shift"
    )


def number_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    tasks: int,
) -> DataFrame:
    """Number rows like `number_rows`, with a single sort and no staging. Each group must fit in one task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.repartitionByRange(tasks, *keys).withColumn(
        name, row_number.cast("bigint")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first `count` rows of each group with their row number.

    Up to the window group limit threshold, Spark keeps only `count` rows per group in each task before the shuffle.
    Above it, Spark would shuffle whole groups, so this falls back to `number_rows`.
    """
    if count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_rows(rows, keys, order, name)
    return ranked.where(col(name) <= count).withColumn(name, col(name).cast("int"))


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over skewed groups, where most are small but any may be very large.

    Small groups use a plain window. Hot groups are range-partitioned into slices; each slice gets its own window,
    and a summary row per slice carries the state from one to the next. `order` must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect and range-partition hot groups. `rows` is read more than once, so stage it if it is expensive."""
        conf = rows.sparkSession.conf
        tasks = int(conf.get("spark.sql.shuffle.partitions"))
        hot_threshold = int(conf.get(HOT_GROUP_ROWS, "20000"))
        large_groups = rows.groupBy(*keys).count().where(col("count") > hot_threshold)
        # A group outside the `tasks` largest is smaller than an average partition. The limit also bounds the broadcasts.
        hot_groups = large_groups.orderBy(desc("count"), *keys).limit(tasks).toArrow()
        if not hot_groups.num_rows:
            return cls(keys, order, rows, None)
        hot_keys = broadcast(
            rows.sparkSession.createDataFrame(hot_groups, large_groups.schema).select(
                *keys
            )
        )
        slice_count = min(
            sum(hot_groups["count"].to_pylist()) // hot_threshold + 1, 4 * tasks
        )
        sliced = join_groups(rows, hot_keys, keys, "left_semi").repartitionByRange(
            slice_count, *keys, *order
        )
        sliced = stage(sliced.withColumn(_SLICE, spark_partition_id()))
        return cls(keys, order, join_groups(rows, hot_keys, keys, "left_anti"), sliced)

    def where(self, condition: Column) -> "OrderedGroups":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def total(
        self, name: str, amount: Column, within: Sequence[str] = ()
    ) -> "OrderedGroups":
        """Add the running sum of a non-null `amount` through the current row, further partitioned by `within`."""
        subgroups = replace(self, keys=[*self.keys, *within])
        result = subgroups._running(
            name,
            amount,
            F.sum,
            F.sum(amount),
            lambda local, carry: local + zeroifnull(carry),
            0,
        )
        return replace(result, keys=self.keys)

    def least(self, name: str, value: Column) -> "OrderedGroups":
        """Add the minimum non-null `value` before each row."""
        return self._running(name, value, F.min, F.min(value), F.least, -1)

    def previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` before each row."""
        last = max_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._running(name, value, _last_non_null, last, coalesce, -1)

    def following(self, name: str, value: Column) -> "OrderedGroups":
        """Add the first non-null `value` after each row."""
        first = min_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._running(name, value, _last_non_null, first, coalesce, -1, desc)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _running(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        slice_summary: Column,
        combine: Callable[[Column, Column], Column],
        frame_end: int,
        direction: Callable[[str], Column] = asc,
    ) -> "OrderedGroups":
        def accumulate(
            column: Column,
            keys: Sequence[str],
            order: Sequence[str],
            end: int = frame_end,
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return agg_func(column).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )

        ordinary = self.ordinary.withColumn(
            name, accumulate(value, self.keys, self.order)
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        slice_keys = [*self.keys, _SLICE]
        summaries = self.sliced.groupBy(*slice_keys).agg(
            slice_summary.alias("_carried")
        )
        carry = summaries.withColumn(
            "_carried", accumulate(col("_carried"), self.keys, [_SLICE], -1)
        )
        sliced = join_groups(
            self.sliced.withColumn(name, accumulate(value, slice_keys, self.order)),
            carry,
            slice_keys,
        )
        sliced = sliced.withColumn(name, combine(col(name), col("_carried"))).drop(
            "_carried"
        )
        # Stage the result because the next calculation also reads it twice.
        return replace(self, ordinary=ordinary, sliced=stage(sliced))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
