"""Date header parsing and UTC date helpers, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    get,
    lit,
    regexp_like,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from lurewatch.functions.terms import string_array

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_DATE_HEADER = (
    r"(?is)\A *(?:(?:mon|tue|wed|thu|fri|sat|sun), +)?"
    rf"(\d\d?) +({'|'.join(MONTHS)}) +((?:19|[2-9]\d)\d\d) +"
    r"((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?) +"
    r"([+-]\d\d[0-5]\d|gmt|utc?)(?: +\(.*\))? *\z"
)


def parse_date_fields(header: Column | str) -> Column:
    """Parse a Date header into [day, month, year, time, zone]; null for an unsupported format."""
    fields = upper(regexp_replace(header, _DATE_HEADER, "$1 $2 $3 $4 $5"))
    return when(regexp_like(header, lit(_DATE_HEADER)), split(fields, " "))


def fields_to_timestamp(fields: Column | str) -> Column:
    """Convert `parse_date_fields` output to a timestamp; null for an invalid date or time zone."""
    day, month, year, time, zone = (get(fields, position) for position in range(5))
    month_number = array_position(string_array(MONTHS), month).cast("string")
    date_str = concat_ws("-", year, month_number, day)
    return concat(date_str, lit(" "), rpad(time, 8, ":00"), zone).try_cast("timestamp")


def periods_since_epoch(instant: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length from the Unix epoch to a timestamp."""
    return floor(unix_seconds(instant) / seconds)


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(instant, SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def utc_week(instant: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return trunc(to_utc_date(instant), "week")


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp; interval arithmetic would use local wall-clock time."""
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)
