"""Validation and normalization helpers for manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, nullif, octet_length, trim, upper

from docketbell.functions.columns import ColumnOrName, as_column

# Case number formats: standard (CM-2023-004711) and legacy (23CM004711).
STANDARD_CASE_NUMBER = r"\A[A-Z]{2}-[0-9]{4}-[0-9]{6,}\z"
OLDER_CASE_NUMBER = r"\A([0-9]{2})([A-Z]{2})([0-9]{6,})\z"


def folded(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def is_padded(text: ColumnOrName) -> Column:
    return as_column(text).startswith(" ") | as_column(text).endswith(" ")


def has_non_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) != length(text)
