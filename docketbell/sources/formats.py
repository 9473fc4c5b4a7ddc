"""Lossless round trips through Parquet, CSV and JSON files.

Empty strings, leading and trailing whitespace, quotes, line breaks and fractional seconds must all be preserved,
and Spark's default CSV and JSON options lose some of them.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docketbell.sources import storage

_TIME_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIME_OPTIONS,
    },
    "json": {"ignoreNullFields": False, **_TIME_OPTIONS},
}
FORMATS = tuple(WRITE_OPTIONS)


def get_read_options(file_format: str) -> dict:
    if file_format != "csv":
        return WRITE_OPTIONS[file_format]
    # Spark distinguishes null (an empty field) from an empty string ("") only if `nullValue` matches no value.
    return {**WRITE_OPTIONS["csv"], "multiLine": True, "nullValue": uuid4().hex}


def publish(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite `folder` with `df` and return the data read back from it."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {', '.join(FORMATS)}."
        )
    df.write.mode("overwrite").format(file_format).options(
        **WRITE_OPTIONS[file_format]
    ).save(folder)
    return read_published(df.sparkSession, folder, df.schema.toDDL(), file_format)


def read_published(
    spark: SparkSession, folder: str, ddl: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a published folder with an explicit schema. Raise if the write did not complete."""
    if not storage.is_write_complete(spark, folder):
        raise FileNotFoundError(f"No complete result is published in {folder}.")
    return (
        spark.read.schema(ddl)
        .format(file_format)
        .options(**get_read_options(file_format))
        .load(folder)
    )
