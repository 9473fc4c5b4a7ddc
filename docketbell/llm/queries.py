"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from docketbell.llm.credentials import STRONG_KINDS, find_credentials
from docketbell.llm.decontamination import find_benchmark_overlap
from docketbell.llm.embedding_dedup import embedding_groups
from docketbell.llm.jaccard_join import jaccard_groups
from docketbell.llm.language import identify_language, train_language_model
from docketbell.llm.line_dedup import remove_similar_lines
from docketbell.llm.packing import pack_documents
from docketbell.llm.quality import score_quality, train_quality_model
from docketbell.llm.substring_dedup import remove_repeated_passages
from docketbell.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path to the production tokenizer in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality scores, with a `keep` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", "quality_score", "keep", "content_score", "metadata_score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, with a digest of the matching item ids."""
    overlap = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line in the corpus is at least 0.8."""
    cleaned = remove_similar_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    groups = jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages and lines of any length, keeping the first occurrence and reporting removed spans."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep_short_units=False
    )
    return cleaned.select("doc_id", "text", "n_removed_words", "removed_spans")


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as `kind:start:end`, with counts and a digest for `STRONG_KINDS`."""
    findings = col("credentials")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        size(F.filter(findings, lambda finding: finding["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors linked by a cosine similarity of at least 0.9, and flag one per group to keep."""
    groups = embedding_groups(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def _in_fold(fold: int, *, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = (
    quality_scores,
    document_languages,
    toxicity_scores,
    credential_findings,
    deduplicated_lines,
    deduplicated_passages,
    near_duplicate_groups,
    embedding_duplicates,
    benchmark_overlap,
    packed_pieces,
)
