"""Wall-clock arithmetic on TIMESTAMP_NTZ, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

HOUR = 3600
DAY = 24 * HOUR
SLOT_SECONDS = 3 * HOUR

_EPOCH = datetime(1970, 1, 1)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would create an instant that shifts with the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return _to_column(timestamp) + expr("INTERVAL 1 SECOND") * seconds


def epoch_to_local_time(epoch: Column, utc_offset: Column | int = 0) -> Column:
    """Convert epoch seconds to local time, `utc_offset` seconds ahead of UTC."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), epoch + utc_offset)


def date_of(timestamp: Column | str) -> Column:
    """Extract the date from a timestamp."""
    return _to_column(timestamp).cast("date")


def format_date(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return date_of(timestamp).cast("string")


def lead_day() -> Column:
    """Return a history row's forecast lead time in 24-hour periods, rounded down."""
    return floor(seconds_between("retrieval_time", "dates") / DAY).cast("int")
