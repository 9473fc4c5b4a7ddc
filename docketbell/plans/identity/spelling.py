"""Fuzzy matching of party names at an edit distance of one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from docketbell.functions.names import name_key, names_someone
from docketbell.jobs import job
from docketbell.sources.database import Database
from docketbell.sources.storage import stage


def one_edit_pairs(names: DataFrame) -> DataFrame:
    """Return all pairs of rows whose `name` values are at Levenshtein distance 1, as structs `a` and `b`.

    Input names must be distinct. Each name is blocked on itself and on each of its single-character deletions. Names
    that share a blocking key and deletion position differ only in that character, so such a block holds at most one
    name per letter of the alphabet and every pair in it is a match. An insertion is detected when a deletion of one
    name equals another full name. Blocking shuffles only hashes, and only once.
    """
    hashed = names.select(
        xxhash64("name").alias("id"), struct(*names.columns).alias("row")
    )
    name = col("row.name")
    position = col("position")
    block_key = when(position == 0, col("id")).otherwise(
        xxhash64(overlay(name, lit(""), position, lit(1)))
    )
    variants = hashed.withColumn("position", explode(sequence(lit(0), length(name))))
    variants = variants.select(
        "id", "position", block_key.alias("remainder")
    ).repartition("remainder")

    block_window = (
        Window.partitionBy("remainder", "position")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_name_id = F.max(when(position == 0, col("id"))).over(
        Window.partitionBy("remainder")
    )
    neighbors = variants.select(
        "id",
        array_append(collect_list("id").over(block_window), full_name_id).alias(
            "partners"
        ),
    )
    id_pairs = neighbors.select("id", explode("partners").alias("other_id")).where(
        col("id") != col("other_id")
    )
    candidates = id_pairs.join(hashed.toDF("other_id", "other"), "other_id").join(
        hashed, "id"
    )

    # The Levenshtein check only guards against hash collisions.
    confirmed = candidates.where(levenshtein("row.name", "other.name", 1) == 1)
    in_order = col("row.name") < col("other.name")
    return confirmed.select(
        when(in_order, col("row")).otherwise(col("other")).alias("a"),
        when(in_order, col("other")).otherwise(col("row")).alias("b"),
    ).distinct()


def find_similar_names(parties: DataFrame) -> DataFrame:
    """Return pairs of normalized names one edit apart (`name_a` < `name_b`), with the party count for each name."""
    names = stage(
        parties.groupBy(name_key().alias("name"))
        .count()
        .where(names_someone(col("name")))
    )
    return one_edit_pairs(names).select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        col("a.count").alias("party_count_a"),
        col("b.count").alias("party_count_b"),
    )


@job
def similar_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List name pairs one insertion, deletion or substitution apart, for a clerk to review as possible duplicates."""
    return find_similar_names(Database(spark, data_dir).parties)
