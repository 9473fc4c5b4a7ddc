"""Group cases that are connected by shared defendants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from docketbell.functions.names import is_defendant, is_unknown_party
from docketbell.jobs import job
from docketbell.operators.components import connected_components, star_links
from docketbell.operators.joins import join_groups
from docketbell.sources.database import Database, Tables
from docketbell.sources.storage import stage


def case_defendants(tables: Tables) -> DataFrame:
    """Return case-defendant pairs, excluding orphaned references and unknown parties."""
    primary = tables.cases.select(
        "case_id", col("first_defendant_id").alias("party_id")
    )
    defendant_links = tables.case_parties.where(is_defendant()).join(
        tables.cases, "case_id"
    )
    codefendants = defendant_links.where(
        col("party_id") != col("first_defendant_id")
    ).select(*primary.columns)
    return primary.unionByName(codefendants).join(
        tables.parties.where(~is_unknown_party()), "party_id", "left_semi"
    )


def group_cases(tables: Tables) -> DataFrame:
    """Label each case with its connected component's lowest case id, case count and distinct defendant count."""
    defendants = stage(case_defendants(tables))
    components = connected_components(star_links(defendants, ["party_id"], "case_id"))
    components = stage(
        components.withColumnsRenamed({"node": "case_id", "group_size": "case_count"})
    )

    def assign_groups(cases: DataFrame) -> DataFrame:
        return cases.join(components, "case_id", "left").withColumn(
            "group_id", coalesce("group_id", "case_id")
        )

    # All of a defendant's cases are in the same group, so keeping one case per defendant gives a distinct count.
    representative_cases = defendants.groupBy("party_id").agg(
        F.min("case_id").alias("case_id")
    )
    defendant_counts = (
        assign_groups(representative_cases)
        .groupBy("group_id")
        .agg(count("*").alias("defendant_count"))
    )
    groups = join_groups(
        assign_groups(tables.cases.select("case_id")),
        defendant_counts,
        ["group_id"],
        "left",
    )
    return groups.fillna({"case_count": 1, "defendant_count": 0})


@job
def related_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every case to a group of cases that share defendants, even transitively, and can be heard together."""
    return group_cases(Database(spark, data_dir))
