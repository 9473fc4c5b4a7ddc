"""Parse phone numbers and type labels from free-text phone entries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

from docketbell.functions.columns import ColumnOrName, as_column
from docketbell.functions.text import folded, null_if_empty
from docketbell.settings import TEXTABLE_TYPES

# Match an optional country code 1 and ten digits starting with 2-9, ignoring punctuation, up to a letter or the end.
# Java's \d, \p{Alpha} and \p{Alnum} match ASCII only.
_DIALABLE = r"\A\P{Alnum}*+1?\P{Alnum}*+[2-9](?:\P{Alnum}*+\d){9}\P{Alnum}*+(?!\d)"
_EXTENSION = r"\A\P{Alpha}*+(?i:ext|x)[. ]*+(\d+)"


def digits(phone: ColumnOrName = "phone_number") -> Column:
    """Extract the digits before the first letter. Anything after that is an extension or a note."""
    return regexp_replace(phone, r"(?s)\P{Alnum}++|\p{Alpha}.*", "")


def is_dialable(phone: ColumnOrName = "phone_number") -> Column:
    return as_column(phone).rlike(_DIALABLE)


def e164(phone: ColumnOrName = "phone_number") -> Column:
    """Format a dialable number as E.164: `+1` followed by ten digits."""
    return concat(lit("+1"), substring(digits(phone), -10, 10))


def extension(phone: ColumnOrName = "phone_number") -> Column:
    """Extract the digits after an `ext` or `x` that directly follows the number, or null if there are none."""
    return null_if_empty(regexp_extract(phone, _EXTENSION, 1))


def phone_status(phone: ColumnOrName = "phone_number") -> Column:
    """Classify a phone entry as `empty`, `placeholder`, `valid` or `malformed`."""
    return (
        when(trim(phone) == "", "empty")
        .when(is_dialable(phone), "valid")
        .when(digits(phone).rlike("[1-9]"), "malformed")
        .otherwise("placeholder")
    )


def is_listed_type(
    phone_type: ColumnOrName = "phone_type",
    allowed_types: Sequence[str] = TEXTABLE_TYPES,
) -> Column:
    """Check the phone type against the daily list's exact-match filter. `Cell` and `CELL PHONE` do not match."""
    return as_column(phone_type).isin(list(allowed_types))


def clean_type(phone_type: ColumnOrName = "phone_type") -> Column:
    return when(folded(phone_type) == "CELL PHONE", "CELL").otherwise(
        folded(phone_type)
    )


def is_mobile_type(phone_type: ColumnOrName = "phone_type") -> Column:
    """Check whether the phone type is mobile, ignoring case and surrounding spaces."""
    return is_listed_type(clean_type(phone_type))
