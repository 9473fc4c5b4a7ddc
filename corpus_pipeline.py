"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the input columns and update `n_chars` when `text` changes. Empty input
produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, struct

from docketbell.llm.decontamination import remove_benchmark_overlap
from docketbell.llm.frames import materialize_with_cleanup
from docketbell.llm.jaccard_join import drop_near_duplicates
from docketbell.llm.line_dedup import remove_similar_lines
from docketbell.llm.packing import pack_documents
from docketbell.llm.quality import score_quality, train_quality_model
from docketbell.llm.queries import read_table, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the co-trained quality classifier, including null and blank texts.

    Rows are scored independently, so duplicates get the same result. If there are no labels, every text that contains
    words is kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_pack_original_row(docs, "text", *model.metadata), model)
        .where("keep")
        .select("original.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and drop documents that become blank as a result.

    Texts that were already null or blank pass through. Null ids sort last, and duplicate rows get the same result.
    """
    deduped = remove_similar_lines(_pack_original_row(docs, "doc_id", "text"))
    retained = deduped.where((size("removed_lines") == 0) | col("text").rlike(r"\S"))
    return _update_char_count(
        retained.select(
            col("original").withField("text", col("text")).alias("row")
        ).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last, identical rows are deduplicated, and texts without words never match other documents.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove word spans that overlap benchmark items, and drop documents that are mostly contaminated.

    Rows are processed independently, regardless of id. Null and empty texts pass through.
    """
    return _update_char_count(
        remove_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the segments with token ids. Null text counts as empty."""
    return pack_documents(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    Each intermediate result is deleted as soon as the next stage has read it and written its own output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _pack_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns plus the full row as an `original` struct, so its output cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("original"))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )
