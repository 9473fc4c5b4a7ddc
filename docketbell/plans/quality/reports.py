"""Data quality and profiling reports for the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from docketbell.functions.columns import rows_of
from docketbell.functions.text import STANDARD_CASE_NUMBER, has_non_ascii, is_padded
from docketbell.jobs import job
from docketbell.operators.joins import flag_matches, union_by_name
from docketbell.operators.lookups import decode_rooms
from docketbell.schema import TABLES
from docketbell.sources.database import Database, Tables

FREE_TEXT_TABLES = ("parties", "cases", "case_parties", "phones", "sessions")


def count_flagged(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the checked and flagged row counts for each check, computed in a single pass."""
    counts = df.agg(
        count("*").alias("total"),
        *[count_if(flag).alias(name) for name, flag in checks.items()]
    )
    return counts.select(
        rows_of(
            {
                "check_name": name,
                "checked_rows": col("total"),
                "flagged_rows": col(name),
            }
            for name in checks
        )
    )


def audit(court: Tables) -> DataFrame:
    """Return one row per data quality check, including those with no failures. A record may fail multiple checks."""
    sessions = decode_rooms(court.sessions, court.lookups)
    session_checks = {
        "unmapped_room": isnull("court_room"),
        "blank_judge": isnull("judge_name") | (trim("judge_name") == ""),
    }
    defendants = court.cases.withColumnRenamed("first_defendant_id", "party_id")
    cases = flag_matches(
        defendants, court.case_parties, ["case_id", "party_id"], "linked"
    )
    case_checks = {
        "padded_case_number": is_padded("case_number"),
        "off_format_case_number": ~trim("case_number").rlike(STANDARD_CASE_NUMBER),
        "missing_filed_date": isnull("filed_date"),
        "unlinked_first_defendant": ~col("linked"),
    }
    parties = flag_matches(court.parties, court.phones, ["party_id"], "has_phone")
    hearings = court.calendar.join(court.cases, "case_id", "left")
    return union_by_name(
        [
            count_flagged(sessions, session_checks),
            count_flagged(cases, case_checks),
            count_flagged(parties, {"party_without_phone": ~col("has_phone")}),
            count_flagged(
                hearings,
                {"hearing_before_filing": col("hearing_date") < col("filed_date")},
            ),
        ]
    )


@job
def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored records fail each data quality check."""
    return audit(Database(spark, data_dir))


def profile_text(court: Tables, tables: Sequence[str]) -> DataFrame:
    """Compute statistics for each string column from a single aggregation of value counts."""

    def unpivot_strings(table: str) -> DataFrame:
        columns = [
            column
            for column, sql_type in TABLES[table].columns.items()
            if sql_type == "string"
        ]
        df = court[table].withColumn("weight", lit(1))
        # Add a zero-weight placeholder row so that an empty table's columns still appear in the report.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("weight")
        )
        records = (
            {"table_name": table, "column_name": column, "value": col(column)}
            for column in columns
        )
        return df.unionByName(placeholder, allowMissingColumns=True).select(
            "weight", rows_of(records)
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value = col("value")
    value_counts = (
        union_by_name(map(unpivot_strings, tables))
        .groupBy("table_name", "column_name", value)
        .agg(F.sum("weight").alias("count"))
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-col("count"), value)))
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        count_rows_where(is_padded(value)).alias("padded_count"),
        count_rows_where(has_non_ascii(value)).alias("non_ascii_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
    )


@job
def profile_text_columns(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = FREE_TEXT_TABLES
) -> DataFrame:
    """Compute an exact profile of every free-text column, for reviewing a new extract before use."""
    return profile_text(Database(spark, data_dir), tables)
