"""Validate incoming rows and fill in defaults and primary keys for the accepted ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, when

from docketbell.functions.columns import first_match
from docketbell.operators.constraints import highest_priority_violations
from docketbell.operators.joins import join_groups, semi_join
from docketbell.plans.loading import incoming
from docketbell.plans.loading.incoming import PARENT_KEY, TABLE_KEY
from docketbell.schema import LOAD_TIERS, LOADABLE, STORED
from docketbell.sources.database import Tables
from docketbell.sources.storage import stage

_UNIT_KEY = ["target_table", "unit_id"]


def decide_rows(court: Tables, rows: DataFrame, unit: str) -> DataFrame:
    """Add a rejection `reason` column, and fill in defaults and primary keys for accepted rows.

    Rows with the same target table and `unit` value are accepted or rejected together: `batch_id` makes inserts
    atomic, and `row_id` validates rows individually. A parent row may come before or after its children.
    """
    unit_rows = rows.withColumn("unit_id", col(unit))
    key_refs = stage(incoming.explode_keys(unit_rows, "row_id", *_UNIT_KEY))
    existing_keys = stage(_probe_stored_keys(court, key_refs))
    validated = unit_rows.join(
        _find_rejected_units(court, unit_rows, key_refs, existing_keys),
        _UNIT_KEY,
        "left",
    )

    is_accepted = col("reason").isNull()
    max_keys = existing_keys.select("parent_table", "highest").toDF(*TABLE_KEY)
    populated = incoming.assign_omitted_keys(
        max_keys, incoming.fill_defaults(validated, is_accepted), is_accepted
    )
    key_columns = {
        spec.key: when(incoming.targets_any_table(spec), col("key_value")).otherwise(
            col(spec.key)
        )
        for spec in LOADABLE
    }
    return populated.withColumns(key_columns).select(
        *rows.columns, "key_value", "reason"
    )


def _probe_stored_keys(court: Tables, key_refs: DataFrame) -> DataFrame:
    """Look up the load's keys in a single scan of the stored keys, which are not shuffled for a small load.

    Return one row per matched key, plus one row per table with the maximum of its other keys in `highest`.
    """
    stored_keys = incoming.stored_keys(court, [spec for spec in STORED if spec.key])
    lookup_keys = key_refs.select(*PARENT_KEY).distinct()
    joined = stored_keys.join(
        lookup_keys,
        [col(left) == col(right) for left, right in zip(TABLE_KEY, PARENT_KEY)],
        "left",
    )
    return (
        joined.groupBy("target_table", "parent_key")
        .agg(F.max("key_value"))
        .toDF(*PARENT_KEY, "highest")
    )


def _find_rejected_units(
    court: Tables, rows: DataFrame, key_refs: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    # Only the first row with a new primary key can be accepted, so each new parent key comes from at most one unit.
    first_row_aggs = F.min("row_id").alias("first_row_id"), min_by(
        "unit_id", "row_id"
    ).alias("provider_id")
    supplied_keys = key_refs.where("supplied").groupBy(*PARENT_KEY).agg(*first_row_aggs)
    joined_refs = join_groups(
        join_groups(key_refs, supplied_keys, PARENT_KEY, "left"),
        existing_keys,
        PARENT_KEY,
        "left",
    )
    is_stored = col("highest").isNotNull()
    key_violation = first_match(
        {
            "primary_key": col("supplied")
            & (is_stored | (col("row_id") > col("first_row_id"))),
            "foreign_key": ~is_stored & isnull("provider_id"),
        }
    )
    # After this filter, rows with no reason are foreign keys that are valid only if their parent's unit is accepted.
    is_valid = isnull("reason") & (col("supplied") | is_stored)
    pending_or_invalid = joined_refs.withColumn("reason", key_violation).where(
        ~is_valid
    )
    row_violations = rows.select(
        *_UNIT_KEY, incoming.row_rejection_reason().alias("reason")
    ).dropna(subset=["reason"])
    unique_violations = incoming.find_unique_violations(court, rows, *_UNIT_KEY).select(
        *_UNIT_KEY, lit("unique").alias("reason")
    )
    check_results = pending_or_invalid.select(
        *_UNIT_KEY, "reason", "parent_table", "provider_id"
    )
    check_results = stage(
        check_results.unionByName(
            row_violations.union(unique_violations), allowMissingColumns=True
        )
    )

    direct_violations = rejected = check_results.dropna(subset=["reason"]).select(
        *_UNIT_KEY, "reason"
    )
    # Cascade rejections from parents to children, with one iteration per load tier that has parents.
    for _ in (tier for tier in LOAD_TIERS if any(spec.parents for spec in tier)):
        rejected_parents = rejected.select(*_UNIT_KEY).toDF(
            "parent_table", "provider_id"
        )
        orphaned = semi_join(
            check_results.where(isnull("reason")),
            rejected_parents,
            rejected_parents.columns,
        )
        rejected = direct_violations.union(
            orphaned.select(*_UNIT_KEY, lit("foreign_key"))
        )
    return stage(highest_priority_violations(rejected, _UNIT_KEY))
