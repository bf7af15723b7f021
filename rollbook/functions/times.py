"""Local timestamp helpers, independent of the session time zone and daylight saving time."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.choices import ColumnOrName, as_column


def timestamp_or_now(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, defaulting to the current local time."""
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a local timestamp to a date."""
    return as_column(timestamp).cast("date")


def at_hour(day: ColumnOrName, hour: int) -> Column:
    """Return the local timestamp for ``hour`` on ``day``."""
    return as_column(day).cast("timestamp_ntz") + F.lit(timedelta(hours=hour))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def to_local_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a local timestamp to whole wall-clock seconds since 1970-01-01."""
    return F.floor(
        seconds_between(timestamp_or_now(datetime(1970, 1, 1)), timestamp)
    ).cast("bigint")
