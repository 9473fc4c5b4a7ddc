"""Date and time arithmetic in the court's local time.

Start times are `timestamp_ntz`. Several Spark functions implicitly convert these values using the session time zone,
which shifts them on daylight saving time (DST) transition days. These helpers avoid that conversion, so results do not
depend on the cluster's time zone.
"""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    current_timestamp,
    date_add,
    expr,
    lit,
    make_dt_interval,
    trunc,
    unix_micros,
)

from docketbell.functions.columns import ColumnOrName, as_column
from docketbell.settings import COURT_TIMEZONE, LEAD_DAYS

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def court_today(timezone: str = COURT_TIMEZONE) -> date:
    """Return today's date in the court's time zone. In the evening, this is a day behind a UTC cluster."""
    return datetime.now(ZoneInfo(timezone)).date()


def court_time(timestamp: ColumnOrName, timezone: str = COURT_TIMEZONE) -> Column:
    """Convert a timestamp to the court's local time."""
    utc_time = _epoch() + _microsecond() * unix_micros(timestamp)
    return convert_timezone(lit("UTC"), lit(timezone), utc_time)


def court_date(
    timestamp: ColumnOrName | None = None, timezone: str = COURT_TIMEZONE
) -> Column:
    """Return the court's local date for a timestamp, defaulting to the current time."""
    return date_of(
        court_time(current_timestamp() if timestamp is None else timestamp, timezone)
    )


def date_of(local_time: ColumnOrName) -> Column:
    return as_column(local_time).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return trunc(date_of(day), "month")


def shift_days(day: ColumnOrName, days: Column | int) -> Column:
    return date_add(day, lit(days).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    """Return local midnight at the start of the given date."""
    return as_column(day).cast("timestamp_ntz")


def shift_time(
    local_time: ColumnOrName,
    days: Column | int = 0,
    hours: Column | int = 0,
    minutes: Column | int = 0,
) -> Column:
    """Add an interval to a local timestamp, ignoring DST transitions."""
    return as_column(local_time) + make_dt_interval(lit(days), lit(hours), lit(minutes))


def at_time(
    day: ColumnOrName, hour: Column | int = 0, minute: Column | int = 0
) -> Column:
    return shift_time(day_start(day), hours=hour, minutes=minute)


def run_date(start_at: ColumnOrName, lead_days: int = LEAD_DAYS) -> Column:
    """Return the date of the daily run that includes the hearing."""
    return shift_days(date_of(start_at), -lead_days)


def wall_micros(local_time: ColumnOrName) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 local time, for differences and bucketing."""
    return call_function("div", as_column(local_time) - _epoch(), _microsecond())


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds between two timestamps. Direct subtraction would depend on the session time zone."""
    return unix_micros(end) - unix_micros(start)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
