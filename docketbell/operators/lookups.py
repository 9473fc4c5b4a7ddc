"""Helpers for resolving codes to descriptions using the shared lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketbell.settings import ROOM_LOOKUP_TYPE


def lookup_family(lookups: DataFrame, lookup_type: str) -> DataFrame:
    """The codes and descriptions of one family; the same code can mean something else in another."""
    return lookups.where(col("lookup_type") == lookup_type).select(
        "lookup_code", "description"
    )


def decode_lookup(
    df: DataFrame, lookups: DataFrame, code_col: str, lookup_type: str, output_col: str
) -> DataFrame:
    """Add the description of `code_col` as `output_col`. Rows with unknown codes are kept with a null description."""
    descriptions = lookup_family(lookups, lookup_type).toDF(code_col, output_col)
    return df.join(descriptions, code_col, "left").select(*df.columns, output_col)


def decode_rooms(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `court_room`, the description of `room_code`."""
    return decode_lookup(df, lookups, "room_code", ROOM_LOOKUP_TYPE, "court_room")
