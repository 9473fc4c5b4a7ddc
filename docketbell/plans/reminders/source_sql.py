"""Run SQL written for the court's source database, using its table, column and function names."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketbell.functions.dates import court_today
from docketbell.jobs import job
from docketbell.sources.catalog import SOURCE_NAMESPACE, register_source_names
from docketbell.sources.database import Database

# This run's hearings fall on the day daylight saving time starts.
DST_CHANGE_RUN_DATE = date(2024, 3, 3)

DAILY_LIST_SQL = """
WITH due AS (
    SELECT DISTINCT
        CaseID,
        EventTypeDescription,
        CaseStartDateTime AS EventDateTime,
        fnGetLookupDescription(CourtRoomCode, 'CourtRoom') AS CourtRoom
    FROM tblCaseEvent
    JOIN tblEvent USING (EventID)
    JOIN tblEventType ON EventTypeID = CaseEventTypeID
    WHERE CaseStartDate = date_add(:as_of, 7)
),
mobiles AS (
    SELECT DISTINCT PartyID, PhoneType, PhoneNumber
    FROM tblPartyPhone
    WHERE PhoneType IN ('CELL', 'MOBILE') AND PartyID IN (
        SELECT DISTINCT FirstDefendantID
        FROM tblCaseEvent
        JOIN tblCase USING (CaseID)
        WHERE CaseStartDate = date_add(:as_of, 7)
    )
)
SELECT CaseID, CasePartyID, CaseNumber, EventTypeDescription, EventDateTime, CourtRoom, PhoneType, PhoneNumber
FROM due
JOIN tblCase USING (CaseID)
JOIN tblCaseParty USING (CaseID)
JOIN mobiles USING (PartyID)
WHERE PartyID = FirstDefendantID
ORDER BY EventDateTime, CaseNumber, EventTypeDescription, CourtRoom, PhoneType, PhoneNumber
"""

_CURRENT_DATE_PATTERN = re.compile(
    r"""(?P<quoted> '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/ )
        | \bcurrent_date\b (?:\s*\(\s*\))?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


def run_source_sql(
    database: Database, sql: str, as_of: date | None = None
) -> DataFrame:
    """Run a query using the source database's identifiers, which are case-insensitive and optionally qualified.

    `CURRENT_DATE` and `:as_of` are both bound to `as_of`, which defaults to today in the court's time zone. Result
    column names are lowercased to match the source database. An invalid query raises immediately. Filter hearings on
    `CaseStartDate` to enable partition pruning when the calendar is partitioned by date.
    """
    spark = database.spark
    register_source_names(database)
    parameterized_sql = _CURRENT_DATE_PATTERN.sub(
        lambda match: match["quoted"] or ":as_of", sql
    )
    previous_namespace = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(SOURCE_NAMESPACE)
    try:
        result = spark.sql(parameterized_sql, args={"as_of": as_of or court_today()})
    finally:
        spark.catalog.setCurrentDatabase(previous_namespace)
    return result.toDF(*map(str.lower, result.columns))


@job
def source_sql_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = DAILY_LIST_SQL,
    as_of: date | None = DST_CHANGE_RUN_DATE
) -> DataFrame:
    """Run `sql` (default: the daily list query) with the source database's identifiers and lookup function."""
    return run_source_sql(Database(spark, data_dir), sql, as_of)
