"""Build a pseudonymized database copy on which developers can run every job without texting real people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from docketbell.functions.stand_ins import (
    is_real_number,
    pseudonymize_name,
    pseudonymize_phone,
)
from docketbell.jobs import job
from docketbell.plans.loading.maintenance import reset_database
from docketbell.schema import STORED
from docketbell.sources import storage
from docketbell.sources.database import Database, Tables


def derive_pseudonymization_key(court: Tables) -> str:
    """Derive a key that is independent of row order and can only be reproduced from all the real names and numbers."""
    hashes = court.parties.select(xxhash64("*").alias("hash")).union(
        court.phones.select(xxhash64("*"))
    )
    return str(hashes.agg(bit_xor("hash")).first()[0])


def pseudonymize_tables(court: Tables, key: str) -> Tables:
    """Return the tables with party names and phone numbers pseudonymized."""
    return court.replacing(
        parties=court.parties.withColumns(
            {name: pseudonymize_name(name, key) for name in ("first_name", "last_name")}
        ),
        phones=court.phones.withColumn(
            "phone_number", pseudonymize_phone("phone_number", key)
        ),
    )


def publish_copy(court: Tables, dev_db: Database) -> None:
    """Publish `court` as the development copy. Raise before writing any table if a real phone number remains."""
    spark = dev_db.spark
    marker = f"{dev_db.root}/_DEVELOPMENT_COPY"
    if dev_db.present(STORED) and not storage.exists(spark, marker):
        raise ValueError(
            f"{dev_db.root} holds a database that is no development copy; choose another output folder."
        )
    with storage.scratch_scope(spark):
        phones = storage.stage(court.phones)
        if real_number_count := phones.where(is_real_number()).count():
            raise ValueError(
                f"{real_number_count} dialable numbers are outside the reserved 555-01XX range."
            )
        storage.create_marker(spark, marker)
        reset_database(court.replacing(phones=phones), dev_db)


@job
def build_development_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Copy the stored tables with pseudonymized names and reserved numbers, and return the copy's parties and phones.

    Keys, formats, duplicates and all other columns are preserved, so the copy is not anonymous: a case number or a
    very common name can still be re-identified. A rerun overwrites the copy, including any data developers loaded.

    Pseudonyms are deterministic for the same input. Pass a secret `key` to keep them stable across extracts.
    """
    source = Database(spark, data_dir)
    dev_db = source.output(out_dir)
    court = source.snapshot()
    publish_copy(
        pseudonymize_tables(court, key or derive_pseudonymization_key(court)), dev_db
    )
    return dev_db.listing("parties", "phones")
