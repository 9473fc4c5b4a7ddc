"""Reports on reminder coverage, why hearings are missed, and how coverage could be improved."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from docketbell.functions.columns import first_match
from docketbell.functions.dates import month_start, run_date
from docketbell.functions.names import is_unknown_party
from docketbell.functions.phones import is_listed_type
from docketbell.jobs import job
from docketbell.operators.joins import flag_matches, join_groups
from docketbell.operators.ordering import top_n_per_group
from docketbell.plans.reminders.recipients import (
    HAS_DIALABLE,
    HAS_MOBILE,
    HAS_PHONE,
    classify_case_reachability,
    filter_dialable_phones,
    count_hearings_per_recipient,
)
from docketbell.settings import EXTRACT_DATE
from docketbell.sources.database import Database, Tables


def explain_unreachable(tables: Tables) -> DataFrame:
    """Return each unreachable hearing with the first daily list join or phone check that it fails."""
    hearings = (
        tables.hearings.join(
            tables.hearing_types.withColumn("has_type", lit(True)),
            "hearing_type_id",
            "left",
        )
        .join(
            tables.sessions.withColumn("has_session", lit(True)), "session_id", "left"
        )
        .join(
            classify_case_reachability(tables).withColumn("has_case", lit(True)),
            "case_id",
            "left",
        )
    )
    reason = first_match(
        {
            "no_case": isnull("has_case"),
            "no_session": isnull("has_session"),
            "no_type": isnull("has_type"),
            "no_defendant_link": isnull("reach"),
            "no_phone": col("reach") < HAS_PHONE,
            "no_mobile_type": col("reach") < HAS_MOBILE,
            "not_dialable": col("reach") < HAS_DIALABLE,
        }
    )
    classified = hearings.select(
        "hearing_id",
        "case_id",
        run_date("start_at").alias("as_of"),
        reason.alias("reason"),
    )
    return classified.dropna(subset=["reason"])


@job
def unreachable_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hearings that get no deliverable text from the daily job, each with its first failure reason."""
    return explain_unreachable(Database(spark, data_dir))


def measure_coverage(tables: Tables) -> DataFrame:
    """Count hearings whose recipient has any phone, a phone of a textable type, and a dialable one of that type."""
    dimensions = ["hearing_month", "hearing_type", "case_type"]
    metrics = {
        "hearing_count": count("*"),
        "with_phone": count_if(col("reach") >= HAS_PHONE),
        "with_mobile": count_if(col("reach") >= HAS_MOBILE),
        "with_dialable": count_if(col("reach") >= HAS_DIALABLE),
    }
    group_counts = (
        tables.hearings.withColumn("hearing_month", month_start("start_at"))
        .join(classify_case_reachability(tables), "case_id")
        .join(tables.hearing_types, "hearing_type_id")
        .groupBy(*dimensions)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    # The cube expands each row into eight, so run it on the pre-aggregated counts instead of the raw hearings.
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
    totals = group_counts.cube(*dimensions).agg(*sum_exprs)
    # An all-null row merges into the grand total and guarantees that row exists even when the calendar is empty.
    null_row = totals.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        totals.unionByName(null_row, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*sum_exprs)
    )


@job
def reminder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reminder coverage by month, hearing type and case type; a null dimension marks a subtotal."""
    return measure_coverage(Database(spark, data_dir))


def measure_rejected_label_impact(tables: Tables) -> DataFrame:
    """Per rejected phone type, count the total and currently unreached hearings of parties with a dialable entry."""
    dialable = filter_dialable_phones(tables.phones)
    rejected_counts = (
        dialable.where(~is_listed_type()).groupBy("phone_type", "party_id").count()
    )
    hearing_counts = flag_matches(
        count_hearings_per_recipient(tables),
        dialable.where(is_listed_type()),
        ["party_id"],
        "reached",
    )
    return (
        join_groups(rejected_counts, hearing_counts, ["party_id"], "left")
        .groupBy("phone_type")
        .agg(
            F.sum("count").alias("entry_count"),
            count("*").alias("party_count"),
            zeroifnull(F.sum("hearing_count")).alias("hearing_count"),
            zeroifnull(F.sum(when(~col("reached"), col("hearing_count")))).alias(
                "gained_hearings"
            ),
        )
    )


@job
def missed_phone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many more hearings would get a text if each rejected phone type were accepted."""
    return measure_rejected_label_impact(Database(spark, data_dir))


def rank_defendants_without_mobile(
    tables: Tables, as_of: date, per_room: int
) -> DataFrame:
    """Rank each room's identified first defendants with no usable mobile by hearing count on or after `as_of`."""
    reachable = (
        filter_dialable_phones(tables.phones.where(is_listed_type()))
        .select("party_id")
        .distinct()
    )
    unreachable = tables.parties.where(~is_unknown_party()).join(
        reachable, "party_id", "left_anti"
    )
    cases = tables.cases.withColumnRenamed("first_defendant_id", "party_id").join(
        unreachable, "party_id", "left_semi"
    )
    hearing_counts = (
        tables.calendar.where(col("hearing_date") >= as_of)
        .join(cases, "case_id")
        .join(tables.sessions, "session_id")
        .groupBy("room_code", "party_id")
        .agg(
            count("*").alias("hearing_count"), F.min("start_at").alias("next_start_at")
        )
    )
    priority_order = [desc("hearing_count"), "next_start_at", "party_id"]
    worklist = top_n_per_group(
        hearing_counts, ["room_code"], priority_order, per_room, "list_position"
    )
    return worklist.select(
        "room_code", "list_position", "party_id", "hearing_count", "next_start_at"
    )


@job
def phone_collection_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    per_room: int = 10
) -> DataFrame:
    """List each room's unreachable defendants with the most upcoming hearings, so clerks can ask for a number."""
    return rank_defendants_without_mobile(Database(spark, data_dir), as_of, per_room)
