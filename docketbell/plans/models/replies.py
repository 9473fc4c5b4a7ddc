"""Classify free-text replies by intent."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from docketbell.jobs import job
from docketbell.plans.messaging.events import is_event_kind
from docketbell.plans.models.saved import TRAINING_CUTOFF, fit_or_load
from docketbell.sources.database import Database
from docketbell.sources.storage import resolve_output_folder, stage

NUM_HASHED_FEATURES = 1 << 13


def with_tokens(replies: DataFrame) -> DataFrame:
    """Add a `tokens` column with the words and character trigrams of `text`. Trigrams make it robust to typos."""
    padded_text = regexp_replace(concat(lit(" "), "text", lit(" ")), r"\s+", " ")
    words = regexp_extract_all("text", lit(r"\p{L}+"), 0)
    return replies.withColumn(
        "tokens",
        concat(words, regexp_extract_all(padded_text, lit("(?s)(?=(...))"), 1)),
    )


def fit_intent_model(labelled: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression after aggregating identical replies into weighted examples."""
    examples = labelled.groupBy("text", "intent").agg(
        count_distinct("event_id").alias("count")
    )
    examples = stage(examples.sortWithinPartitions("text", "intent"))
    label_indexer = StringIndexer(
        inputCol="intent", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="present",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=0.001,
            standardization=False,
            maxIter=25,
            tol=1e-3,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_intent",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(with_tokens(examples)))


@job
def classify_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    out_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict each reply's intent with a model trained on clerk-labelled replies from before the cutoff.

    Predictions are null when retraining with no labelled replies.
    """
    text = lower(coalesce("reply_text", lit("")))
    replies = (
        Database(spark, data_dir)
        .message_events.where(is_event_kind("reply"))
        .withColumn("text", text)
    )
    labelled = replies.where(col("intent").isNotNull() & (col("occurred_at") < cutoff))
    distinct_replies = replies.select("event_id", "text").distinct()
    if retrain and labelled.isEmpty():
        return distinct_replies.select(
            "event_id", lit(None).cast("string").alias("predicted_intent")
        )

    model_dir = f"{resolve_output_folder(spark, out_dir)}/models/reply_intent"
    model = fit_or_load(model_dir, lambda: fit_intent_model(labelled), retrain)
    return model.transform(with_tokens(distinct_replies)).select(
        "event_id", "predicted_intent"
    )
