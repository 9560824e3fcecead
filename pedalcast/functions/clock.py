"""Wall-clock arithmetic on ``timestamp_ntz`` values, where every day has 24 hours.

``date_trunc`` and ``timestampdiff`` are avoided because they convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, month, trunc, weekday

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def wall_clock(time: datetime | None) -> Column:
    """Return ``time`` as a ``timestamp_ntz`` literal."""
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def hours(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` hours for use in timestamp arithmetic."""
    return make_dt_interval(lit(0), lit(num_hours).cast("int"))


def hours_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval hour").cast("bigint")


def timestamp_at_hour(day: Column, hour: Column | int) -> Column:
    return day.cast("timestamp_ntz") + hours(hour)


def floor_to_hour(time: Column) -> Column:
    return timestamp_at_hour(time.cast("date"), F.hour(time))


def date_column(col_name: str) -> Column:
    return col(col_name).cast("date")


def week_start_column(col_name: str) -> Column:
    """Truncate a date or timestamp column to the Monday of its week."""
    return trunc(date_column(col_name), "week")


def calendar_fields(col_name: str) -> dict[str, Column]:
    """Extract the hour of day, weekday (Monday is 0), ISO date, month and weekend flag from a timestamp column."""
    return {
        "hour": F.hour(col_name),
        "weekday": weekday(col_name),
        "date": date_column(col_name).cast("string"),
        "month": month(col_name),
        "weekend": (weekday(col_name) >= 5).cast("int"),
    }
