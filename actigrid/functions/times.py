"""Parse and convert device timestamps: ``YYYY-MM-DDTHH:MM:SS`` plus an offset such as ``-0400``.

All functions use ``TIMESTAMP_NTZ``, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, substring, when

from actigrid.cadence import SECONDS_PER_DAY
from actigrid.functions.numeric import ColumnOrName, as_column

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse the wearer's local time, returning null if the date or time is invalid."""
    return substring(text, 1, 19).try_cast("timestamp_ntz")


def offset_minutes(text: ColumnOrName) -> Column:
    """Parse the UTC offset in minutes, positive when local time is ahead of UTC."""
    hours = substring(text, 21, 2).try_cast("int")
    minutes = substring(text, 23, 2).try_cast("int")
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    return sign * (hours * 60 + minutes)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a device timestamp and convert it to UTC."""
    return to_utc(parse_local_timestamp(text), offset_minutes(text))


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse to Unix epoch seconds, which are much cheaper to process than timestamps."""
    return to_epoch_seconds(parse_local_timestamp(text)) - offset_minutes(text) * 60


def to_utc(timestamp: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    return add_seconds(timestamp, as_column(offset_minutes) * -60)


def is_valid_timestamp(text: ColumnOrName) -> Column:
    """Return whether the text matches the device format exactly and is a valid date and time."""
    return parse_local_timestamp(text).isNotNull() & as_column(text).rlike(
        TIMESTAMP_PATTERN
    )


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(timestamp) + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from start to end, truncated toward zero.

    ``timestamp_diff`` is avoided because it interprets both timestamps in the session time zone.
    """
    return (as_column(end) - as_column(start)).cast("long")


def second_of_day(timestamp: ColumnOrName) -> Column:
    return pmod(to_epoch_seconds(timestamp), lit(SECONDS_PER_DAY))


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return add_seconds(expr(_EPOCH), as_column(seconds))
