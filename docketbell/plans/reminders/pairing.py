"""Join hearings to their recipients' phones. All reminder lists are built from these transformations.

Reminder lists contain only distinct rows. Hearings and phone entries are deduplicated before the join rather than
after it, so duplicates on both sides cannot cause a row explosion. Values are not normalized: invalid numbers are
retained, and the same number in two formats produces two rows.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from docketbell.functions.columns import any_of
from docketbell.functions.dates import day_start, run_date
from docketbell.functions.names import is_defendant
from docketbell.functions.phones import is_listed_type
from docketbell.operators.joins import semi_join
from docketbell.operators.lookups import decode_rooms
from docketbell.operators.partitioning import groups_fit_tasks, choose_partition_count
from docketbell.settings import LEAD_DAYS, TEXTABLE_TYPES
from docketbell.sources.database import DAY_COLUMN, Tables

REMINDER_COLUMNS = {
    "case_id": "bigint",
    "case_party_id": "bigint",
    "case_number": "string",
    "hearing_type": "string",
    "start_at": "timestamp_ntz",
    "court_room": "string",
    "phone_type": "string",
    "phone_number": "string",
}
REMINDER_DDL = ", ".join(
    f"{column} {sql_type}" for column, sql_type in REMINDER_COLUMNS.items()
)

# Deduplication key: the hearing fields shown in a reminder. Hearings that match on these are one court appearance.
APPEARANCE_KEY = ["case_id", "hearing_type", "start_at", "court_room"]

# Sort by the first two columns; the rest are tiebreakers that make the order deterministic.
SENDING_ORDER = [
    "start_at",
    "case_number",
    "hearing_type",
    "court_room",
    "phone_type",
    "phone_number",
    "case_party_id",
]


def hearings_due(
    hearings: DataFrame, as_of: date, lead_days: int | Sequence[int] = LEAD_DAYS
) -> DataFrame:
    """Return hearings exactly `lead_days` days after `as_of`, from midnight (inclusive) to midnight (exclusive)."""
    day_offsets = [lead_days] if isinstance(lead_days, int) else lead_days
    due_dates = [as_of + timedelta(offset) for offset in day_offsets]
    if DAY_COLUMN in hearings.columns:
        return hearings.where(col(DAY_COLUMN).isin(due_dates))
    start = col("start_at")
    return hearings.where(
        any_of(
            (start >= day_start(lit(day)))
            & (start < day_start(lit(day + timedelta(1))))
            for day in due_dates
        )
    )


def filter_textable_phones(
    phones: DataFrame, phone_types: Sequence[str] = TEXTABLE_TYPES
) -> DataFrame:
    """Return phone entries whose type exactly matches one of `phone_types`."""
    return phones.where(is_listed_type("phone_type", phone_types))


def join_first_defendant(cases: DataFrame, case_parties: DataFrame) -> DataFrame:
    """Join each case to its first defendant's `case_parties` row, dropping unmatched cases."""
    return cases.withColumnRenamed("first_defendant_id", "party_id").join(
        case_parties, ["case_id", "party_id"]
    )


def join_codefendants(cases: DataFrame, case_parties: DataFrame) -> DataFrame:
    """Join each case to the `case_parties` rows of its defendants, excluding the first defendant."""
    defendants = cases.join(case_parties.where(is_defendant()), "case_id")
    return defendants.where(col("party_id") != col("first_defendant_id"))


def join_phones(df: DataFrame, phones: DataFrame) -> DataFrame:
    """Join each row to all of its party's phones, dropping parties that have none."""
    return df.join(phones, "party_id")


def join_hearings(df: DataFrame, hearings: DataFrame) -> DataFrame:
    """Join each row to all of its case's hearings."""
    return df.join(hearings, "case_id")


def join_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add each hearing's room code and judge. Sessions grow with the calendar, so Spark picks the join strategy."""
    return df.join(sessions, "session_id")


def join_hearing_types(df: DataFrame, hearing_types: DataFrame) -> DataFrame:
    """Add each hearing's type code and description."""
    return df.join(hearing_types, "hearing_type_id")


def project_reminders(df: DataFrame) -> DataFrame:
    """Select the daily list's columns in schema order."""
    return df.select(*REMINDER_COLUMNS)


def sort_by_sending_order(reminders: DataFrame) -> DataFrame:
    return reminders.orderBy(*SENDING_ORDER)


def with_run_date(reminders: DataFrame) -> DataFrame:
    """Prepend an `as_of` column with the run date of each row's daily list."""
    return reminders.select(run_date("start_at").alias("as_of"), *reminders.columns)


def enrich_hearings(tables: Tables, hearings: DataFrame) -> DataFrame:
    """Add each hearing's session, type and room description, dropping hearings with no matching session or type."""
    return _add_descriptions(tables, join_sessions(hearings, tables.sessions))


def get_distinct_appearances(tables: Tables, hearings: DataFrame) -> DataFrame:
    """Deduplicate `hearings` into one row per appearance, with its `hearing_count`."""
    return _aggregate_appearances(enrich_hearings(tables, hearings))


def get_bulk_appearances(tables: Tables, hearings: DataFrame) -> DataFrame:
    """Like `get_distinct_appearances`, but with bounded task sizes for large date ranges. Scans `hearings` three times.

    A single shuffle on `case_id` serves both the aggregation and a downstream join. If any case is too large for one
    task, hearings are repartitioned by case and start time instead, and the join gets its own shuffle, whose skewed
    partitions Spark can split.
    """
    keys = (
        ["case_id"]
        if groups_fit_tasks(hearings, ["case_id"], "hearing_id")
        else ["case_id", "start_at"]
    )
    return _aggregate_appearances(
        _add_descriptions(
            tables,
            join_sessions(hearings, tables.sessions).repartition(
                choose_partition_count(hearings), *keys
            ),
        )
    )


def distinct_entries(
    phones: DataFrame, phone_types: Sequence[str] = TEXTABLE_TYPES
) -> DataFrame:
    """Deduplicate each party's textable phone entries, counting occurrences in `entry_count`."""
    grouped_phones = filter_textable_phones(phones, phone_types).groupBy(
        "party_id", "phone_type", "phone_number"
    )
    return grouped_phones.agg(count("*").alias("entry_count"))


def get_defendant_contacts(tables: Tables) -> DataFrame:
    """Return one row per case and distinct textable phone entry of its first defendant."""
    contacts = join_phones(
        join_first_defendant(tables.cases, tables.case_parties),
        distinct_entries(tables.phones),
    )
    return contacts.select(
        "case_id", "case_party_id", "case_number", "phone_type", "phone_number"
    )


def get_phones_for_hearings(tables: Tables, hearings: DataFrame) -> DataFrame:
    """Filter phones to the first defendants of `hearings`, to avoid parsing or grouping unrelated entries."""
    defendants = join_hearings(tables.cases, hearings).select(
        col("first_defendant_id").alias("party_id")
    )
    return semi_join(tables.phones, defendants, ["party_id"])


def build_distinct_reminders(
    tables: Tables, hearings: DataFrame, phone_types: Sequence[str] = TEXTABLE_TYPES
) -> DataFrame:
    """Build distinct reminders for a small set of hearings; `pair_count` is each row's count before deduplication.

    Starting the joins from the hearings keeps every intermediate result small.
    """
    due_cases = join_hearings(tables.cases, get_distinct_appearances(tables, hearings))
    phone_entries = distinct_entries(
        get_phones_for_hearings(tables, hearings), phone_types
    )
    pairs = join_phones(
        join_first_defendant(due_cases, tables.case_parties), phone_entries
    )
    return pairs.select(
        *REMINDER_COLUMNS,
        (col("hearing_count") * col("entry_count")).alias("pair_count"),
    )


def build_reminders(
    tables: Tables, hearings: DataFrame, phone_types: Sequence[str] = TEXTABLE_TYPES
) -> DataFrame:
    """Build reminders for a small set of hearings."""
    return project_reminders(build_distinct_reminders(tables, hearings, phone_types))


def build_bulk_reminders(
    tables: Tables, hearings: DataFrame, contacts: DataFrame | None = None
) -> DataFrame:
    """Build reminders with run dates for a large date range; `contacts` defaults to first defendants and their phones.

    Defendants are joined to phones first so that hearings, the largest table, go through only one large join.
    """
    if contacts is None:
        contacts = get_defendant_contacts(tables)
    return with_run_date(
        project_reminders(
            join_hearings(contacts, get_bulk_appearances(tables, hearings))
        )
    )


def _add_descriptions(tables: Tables, hearings: DataFrame) -> DataFrame:
    """Add hearing type and room descriptions. These long strings are joined after shuffles where possible."""
    return decode_rooms(
        join_hearing_types(hearings, tables.hearing_types), tables.lookups
    )


def _aggregate_appearances(enriched_hearings: DataFrame) -> DataFrame:
    return enriched_hearings.groupBy(*APPEARANCE_KEY).agg(
        count("*").alias("hearing_count")
    )
