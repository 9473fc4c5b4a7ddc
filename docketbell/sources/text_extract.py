"""Read CSV extracts using their declared types, without schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from docketbell.schema import TableSpec
from docketbell.sources.formats import get_read_options

RAW_TEXT_COLUMN = "raw_text"


def scan_text_extract(
    spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True
) -> DataFrame:
    """Read the table's columns, plus the `raw_text` of any record with a value that cannot be parsed as its type.

    The header may use any letter case and column order, but must include every declared column and match across files.
    Files with multiline values are not splittable; if there are none, disable `multi_line` to read them in parallel.
    """
    options = get_read_options("csv") | {
        "multiLine": multi_line,
        "lineSep": None,
        "columnNameOfCorruptRecord": RAW_TEXT_COLUMN,
    }
    options = {name: str(value) for name, value in options.items() if value is not None}
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    if missing := [column for column in spec.columns if column not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}.")

    ddl = ", ".join(
        f"`{name.replace('`', '``')}` {spec.columns.get(name, 'string')}"
        for name in [*header, RAW_TEXT_COLUMN]
    )
    records = spark.read.schema(ddl).options(**options, enforceSchema=False).csv(path)
    # The reader also flags a quoted empty field in a non-string column as corrupt. Reparse it as null to clear that.
    reparsed = from_csv(RAW_TEXT_COLUMN, ddl, options | {"nullValue": ""})
    return records.select(
        *spec.columns, reparsed[RAW_TEXT_COLUMN].alias(RAW_TEXT_COLUMN)
    )
