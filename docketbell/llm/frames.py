"""DataFrame helpers shared by the corpus operators: keys, result joins, materialization and training samples."""

from collections.abc import Callable, Mapping
from contextvars import copy_context
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from docketbell.sources.storage import scratch_scope, stage

# Documents with a null id sort last.
LAST_RANK = 2**63 - 1

_SCRATCH_SETTINGS = {
    # Every step writes its output to a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Derive = Callable[[Column], Mapping[str, Column]]


def digest(column: str) -> Column:
    """Return the SHA-256 digest of a column for use as a join key."""
    return unhex(sha2(col(column).cast("string"), 256))


def document_rank(column: str = "doc_id") -> Column:
    return coalesce(col(column).cast("long"), lit(LAST_RANK))


def document_key(rank_column: str = "doc_id") -> Column:
    """Return a composite key of rank and text hash that distinguishes documents even with duplicate or null ids."""
    return struct(
        document_rank(rank_column).alias("rank"), xxhash64("text").alias("fingerprint")
    )


def temp_column_name() -> str:
    return f"_{uuid4().hex}"


def with_derived_columns(df: DataFrame, result: Column, derive: Derive) -> DataFrame:
    """Evaluate `result` once per row and add the columns derived from it."""
    result_column = temp_column_name()
    return (
        df.withColumn(result_column, result)
        .withColumns(dict(derive(col(result_column))))
        .drop(result_column)
    )


def explode_keyed(df: DataFrame, key: Column, items: Column) -> DataFrame:
    """Explode an array into one (`key`, `position`, `item`) row per element.

    The key is passed through the generator. If it were selected alongside it, codegen would recompute it for every
    element, and hashing a long text once per line takes quadratic time.
    """
    keyed = df.select(key.alias("key"), items.alias("item"))
    pairs = arrays_zip(array_repeat("key", array_size("item")).alias("key"), "item")
    return keyed.select(posexplode(pairs).alias("position", "pair")).select(
        "pair.key", "position", "pair.item"
    )


def join_results(
    df: DataFrame, key: Column, results: DataFrame, derive: Derive
) -> DataFrame:
    """Left join `results` on `key` and add derived columns. `derive` gets the matched row as a struct, or null.

    `results` should be staged, so that each side gets its own shuffle and Spark can split skewed keys.
    """
    key_column = temp_column_name()
    result_column = temp_column_name()
    result_structs = results.select(struct("*").alias(result_column))
    joined = df.withColumn(key_column, key).join(
        result_structs, col(key_column) == col(result_column)["key"], "left"
    )
    return joined.withColumns(dict(derive(col(result_column)))).drop(
        key_column, result_column
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation, stage its result in the shared folder and clean up the intermediate data."""
    outer_context = copy_context()
    unset_keys = [
        name for name in _SCRATCH_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _SCRATCH_SETTINGS[name])
    try:
        with scratch_scope(spark):
            return outer_context.run(stage, compute())
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_labels(examples: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate the examples and replace `doc_id` with its `label` from `labels`: 0, 1 or null.

    Labels other than 0 and 1 are ignored, and an example with conflicting labels counts as unlabelled.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .distinct()
    )
    consensus_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    return (
        examples.distinct()
        .join(valid_labels, "doc_id", "left")
        .groupBy(*examples.drop("doc_id").columns)
        .agg(consensus_label)
    )


def training_sample(
    examples: DataFrame,
    labels: DataFrame,
    *,
    labelled: int,
    text_bytes: int | None = None,
) -> DataFrame:
    """Return a deterministic sample of the distinct examples that get a non-null `label` from `with_labels`.

    `examples` has `doc_id`, `text` and any other model inputs; `labels` has `doc_id` and `label`. The sample has at
    most `labelled` rows and, if given, at most `text_bytes` bytes of text. Only hashes are shuffled to select the
    rows.
    """
    input_columns = [name for name in examples.columns if name != "doc_id"]
    keyed = examples.withColumn("fingerprint", xxhash64(*input_columns))
    fingerprints = keyed.select(
        "doc_id", "fingerprint", zeroifnull(octet_length("text")).alias("bytes")
    )
    fingerprint_labels = stage(with_labels(fingerprints, labels))

    sample = (
        fingerprint_labels.where(isnotnull("label"))
        .orderBy("fingerprint")
        .limit(labelled)
    )
    if text_bytes is not None:
        # The sample is bounded, so one window partition is safe. Drop oversized examples first so they don't use up the budget.
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy(isnull("fingerprint")).orderBy("fingerprint")
        )
        sample = sample.where(col("bytes") <= text_bytes).withColumn(
            "bytes", cumulative_bytes
        )
        sample = sample.where(col("bytes") <= text_bytes)
    # Safe to broadcast: the sample has at most `labelled` narrow rows.
    return (
        keyed.join(broadcast(sample), "fingerprint")
        .select("fingerprint", *input_columns, "label")
        .distinct()
    )
