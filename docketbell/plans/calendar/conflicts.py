"""Detect judges and defendants who are scheduled in multiple rooms at once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    greatest,
    size,
    sort_array,
    struct,
    when,
)

from docketbell.functions.columns import floor_to_multiple, rows_of
from docketbell.functions.dates import MINUTE, wall_micros
from docketbell.functions.names import is_unknown_party
from docketbell.functions.text import folded
from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.operators.ordering import OrderedGroups
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage

_SLOT_KEY = ["party_id", "room_code", "time"]


def find_double_bookings(tables: Tables) -> DataFrame:
    """Find double-booked judges by name, ignoring case and padding. Sessions without a judge name are excluded."""
    sessions = tables.sessions.withColumn("judge", folded("judge_name")).where(
        col("judge") != ""
    )
    return (
        tables.hearings.groupBy("session_id", "start_at")
        .count()
        .join(sessions, "session_id")
        .groupBy("judge", "start_at")
        .agg(
            sort_array(collect_set("room_code")).alias("room_codes"),
            F.sum("count").alias("hearing_count"),
        )
        .where(size("room_codes") > 1)
    )


@job
def judge_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start times at which a judge has hearings in multiple rooms."""
    return find_double_bookings(Database(spark, data_dir))


def find_defendant_conflicts(tables: Tables, minutes: int) -> DataFrame:
    """Count each hearing's conflicts without a pairwise self-join, which would be quadratic in a defendant's hearings.

    Hearings with no other session close in time are filtered out. The rest are aggregated into slots by defendant,
    room and start time, then scanned with a sweep line over time buckets of width `minutes`.
    """
    threshold = minutes * MINUTE
    known = tables.parties.where(~is_unknown_party())
    cases = tables.cases.withColumnRenamed("first_defendant_id", "party_id").join(
        known, "party_id", "left_semi"
    )
    hearings = stage(
        tables.hearings.join(cases, "case_id").select(
            "hearing_id", "party_id", "session_id", "start_at"
        )
    )
    candidates = _prefilter_conflict_candidates(
        hearings.withColumn("time", wall_micros("start_at")), threshold
    )
    candidates = stage(
        candidates.join(tables.sessions, "session_id").select(
            "hearing_id", "start_at", *_SLOT_KEY
        )
    )
    slots = candidates.groupBy(*_SLOT_KEY).agg(
        count("*").alias("size"), F.min("hearing_id").alias("lowest_id")
    )
    conflicts = join_groups(
        candidates, _count_slot_conflicts(slots, threshold), _SLOT_KEY
    )
    return conflicts.select(
        "hearing_id", "party_id", "start_at", "conflict_count", "first_conflict_id"
    )


@job
def defendant_conflicts(
    spark: SparkSession, data_dir: str, *, minutes: int = 60
) -> DataFrame:
    """Return hearings whose defendant is scheduled in another room less than `minutes` earlier or later."""
    return find_defendant_conflicts(Database(spark, data_dir), minutes)


def _prefilter_conflict_candidates(hearings: DataFrame, threshold: int) -> DataFrame:
    """Cheaply prefilter to hearings whose defendant has multiple sessions in or near the same coarse time bucket."""
    time, period = col("time"), 24 * threshold
    buckets = explode(
        array_distinct(
            array(
                floor_to_multiple(time - threshold, period),
                floor_to_multiple(time + threshold, period),
            )
        )
    )
    multi_session = (
        hearings.withColumn("period", buckets)
        .groupBy("party_id", "period")
        .agg((F.min("session_id") != F.max("session_id")).alias("mixed"))
        .where("mixed")
    )
    return hearings.withColumn("period", floor_to_multiple(time, period)).join(
        stage(multi_session), ["party_id", "period"], "left_semi"
    )


def _count_slot_conflicts(slots: DataFrame, threshold: int) -> DataFrame:
    """For each conflicting slot, return the count and lowest id of hearings in other rooms within `threshold`.

    Time is bucketed by `threshold` microseconds, so a slot's conflict range covers its own bucket, the start of the
    next and the end of the previous one. A forward and a backward sweep per bucket order the events so that exactly
    those in range precede the slot's probe event. Each sweep holds one defendant's distinct rooms and start times
    across two buckets, and oversized sweeps are split into slices.
    """
    time = col("time")
    bucket = floor_to_multiple(time, threshold)

    def build_event(
        sweep_bucket: Column, is_forward: bool, position: Column, is_probe: bool
    ) -> dict:
        return {
            "lane": sweep_bucket,
            "forward": is_forward,
            "position": position,
            "counted": not is_probe,
        }

    event_specs = [
        build_event(bucket, True, time, False),
        build_event(bucket - threshold, True, time, False),
        build_event(bucket, True, time + threshold, True),
        build_event(bucket + threshold, False, -time, False),
        build_event(bucket, False, threshold - time, True),
    ]
    events = slots.select(*_SLOT_KEY, "size", "lowest_id", rows_of(event_specs))

    # Probes sort before counted events at the same position.
    sweeps = OrderedGroups.of(
        events, ["party_id", "lane", "forward"], ["position", "counted", "lowest_id"]
    )
    is_counted = col("counted")
    hearing_count = when(is_counted, col("size")).otherwise(0)
    sweeps = sweeps.total("ahead", hearing_count).least(
        "best", when(is_counted, struct("lowest_id", "room_code"))
    )
    # If the running minimum id is in the probe's own room, fall back to the minimum from any other room. That is the
    # lowest id that either exceeded a running minimum from a different room or was replaced by one.
    is_other_room = col("room_code") != col("best.room_code")
    sweeps = sweeps.least(
        "runner_up",
        when(is_counted & is_other_room, greatest("lowest_id", "best.lowest_id")),
    )
    other_room_count = col("ahead") - col("ahead_in_room")
    conflict_id = when(is_other_room, col("best.lowest_id")).otherwise(col("runner_up"))
    return (
        sweeps.total("ahead_in_room", hearing_count, within=["room_code"])
        .rows()
        .where(~is_counted & (other_room_count > 0))
        .groupBy(*_SLOT_KEY)
        .agg(
            F.sum(other_room_count).alias("conflict_count"),
            F.min(conflict_id).alias("first_conflict_id"),
        )
    )
