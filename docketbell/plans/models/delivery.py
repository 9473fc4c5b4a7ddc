"""Predict SMS delivery failures."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from docketbell.functions.phones import extension, is_mobile_type
from docketbell.jobs import job
from docketbell.operators.joins import join_groups
from docketbell.plans.messaging.events import EVENT_ORDER, is_event_kind
from docketbell.plans.models.saved import TRAINING_CUTOFF, fit_or_load
from docketbell.plans.reminders.recipients import filter_dialable_phones
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import resolve_output_folder, stage

FEATURES = [
    "failures",
    "deliveries",
    "failure_rate",
    "has_extension",
    "has_note",
    "other_holders",
    "filed_as_landline",
]


def build_message_features(court: Tables, cutoff: datetime) -> DataFrame:
    """Return each queued message's `queued_at`, features and `failed` label (null if unknown at the cutoff)."""
    event_filter = is_event_kind("queued") | (
        is_event_kind("failed", "delivered") & (col("occurred_at") < cutoff)
    )
    first_queued = F.min(
        when(is_event_kind("queued"), struct(*EVENT_ORDER, "e164", "phone_id"))
    )
    failed = F.min(when(~is_event_kind("queued"), is_event_kind("failed").cast("int")))
    messages = stage(
        court.message_events.where(event_filter)
        .groupBy("message_id")
        .agg(first_queued.alias("queued"), failed.alias("failed"))
        .dropna(subset=["queued"])
        .select(
            "message_id",
            "failed",
            "queued.e164",
            "queued.phone_id",
            "queued.occurred_at",
        )
    )
    history = messages.groupBy("e164").agg(
        F.sum("failed").alias("all_failed"), count("failed").alias("all_settled")
    )
    phone_stats = (
        filter_dialable_phones(court.phones)
        .groupBy("e164")
        .agg(
            count_distinct("party_id").alias("holders"),
            bool_or(~is_mobile_type()).alias("landline"),
        )
    )
    enriched = messages.join(court.phones, "phone_id", "left")
    enriched = join_groups(
        enriched, history.join(phone_stats, "e164", "left"), ["e164"]
    )

    # Exclude each message's own outcome from its number's history to prevent target leakage.
    failure_count = zeroifnull("all_failed") - zeroifnull("failed")
    outcome_count = col("all_settled") - col("failed").isNotNull().cast("int")
    feature_exprs = [
        log1p(failure_count),
        log1p(outcome_count - failure_count),
        failure_count / (outcome_count + 1),
        extension().isNotNull(),
        col("phone_number").rlike("[A-Za-z]"),
        log("holders"),
        col("landline"),
    ]
    features = [
        F.round(zeroifnull(expr.cast("double")), 1).alias(name)
        for name, expr in zip(FEATURES, feature_exprs)
    ]
    return enriched.select(
        "message_id", col("occurred_at").alias("queued_at"), "failed", *features
    )


def fit_failure_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Features are rounded, so identical examples are aggregated into weighted rows."""
    # Add one all-zero example per class so the model can be fitted when the log has few or no labels.
    placeholders = examples.sparkSession.range(2, numPartitions=1).toDF("failed")
    padded = (
        examples.dropna(subset=["failed"])
        .unionByName(placeholders, allowMissingColumns=True)
        .fillna(0.0, FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(
            labelCol="failed", weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
        ),
    ]
    weighted = (
        padded.groupBy("failed", *FEATURES)
        .count()
        .sortWithinPartitions("failed", *FEATURES)
    )
    return Pipeline(stages=stages).fit(stage(weighted))


@job
def predict_failed_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    out_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict failure probability for messages queued at or after the cutoff, so clerks can find better numbers."""
    messages = stage(build_message_features(Database(spark, data_dir), cutoff))
    in_scoring_period = col("queued_at") >= cutoff
    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/failed_delivery"
    model = fit_or_load(
        model_dir,
        lambda: fit_failure_model(messages.where(~in_scoring_period)),
        retrain,
    )
    scored = model.transform(messages.where(in_scoring_period))
    return scored.select(
        "message_id",
        vector_to_array(col("probability"))[1].alias("failure_probability"),
    )
