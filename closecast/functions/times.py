"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    substring_index,
    unix_micros,
    when,
    window,
)

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440

# Midnight on a Monday before all data, so offsets are positive and weeks start on Monday.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Timestamp wire format: yyyy-MM-dd HH:mm:ss. Year 0 is invalid.
_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def minute_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return expr(f"INTERVAL {minutes} MINUTE")


def seconds_since_origin(time_col: str) -> Column:
    """Return the number of whole seconds from a fixed origin to ``time_col``."""
    return expr(f"CAST(`{time_col}` - {_ORIGIN} AS BIGINT)")


def timestamp_from_origin_seconds(seconds: Column) -> Column:
    """Convert an offset in seconds to a timestamp; the inverse of :func:`seconds_since_origin`."""
    return expr(_ORIGIN) + seconds * expr("INTERVAL 1 SECOND")


def period_index(time_col: str, seconds: int) -> Column:
    """Return the index of the period containing ``time_col``, with the period length given in ``seconds``."""
    return call_function("div", seconds_since_origin(time_col), lit(seconds))


def day_period_index(time_col: str, days: int) -> Column:
    """Return the index of the period containing ``time_col``, with the period length given in ``days``."""
    return expr(f"datediff(date(`{time_col}`), date({_ORIGIN})) div {days}")


def period_start(time_col: str, length_minutes: int = 1) -> Column:
    """Return the start of the period containing ``time_col``. Lengths that evenly divide a day align to midnight.

    Uses Spark's tumbling window, so a projection supports only one length and drops rows with a null timestamp.
    """
    return window(time_col, f"{length_minutes} minutes").start


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def micros_since_origin(time_col: str) -> Column:
    """Return the number of whole microseconds from a fixed origin to ``time_col``."""
    return micros_between(expr(_ORIGIN), col(time_col))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + unix_micros(instant) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def to_wire_time(time_col: str) -> Column:
    """Serialize a timestamp to the wire format, truncated to the second."""
    return substring_index(col(time_col).cast("string"), ".", 1)


def from_wire_time(text_col: str) -> Column:
    """Parse a wire-format timestamp, returning null for other formats and invalid dates."""
    return when(
        col(text_col).rlike(_WIRE_TIME_PATTERN), col(text_col).try_cast("timestamp_ntz")
    )
