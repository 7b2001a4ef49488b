"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` first convert a ``timestamp_ntz`` to
the session time zone, which shifts values in a daylight-saving gap. These functions do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def interval_seconds(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds, for timestamp arithmetic."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    return _micros_between(F.expr(_EPOCH), ts)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def floor_to_window(ts: ColumnOrName, size_seconds: int) -> Column:
    """Return the start of the tumbling window containing ``ts``, or null if ``ts`` is null."""
    offset_micros = F.pmod(epoch_micros(ts), F.lit(size_seconds * MICROS_PER_SECOND))
    return as_column(ts) - F.expr(_MICROSECOND) * offset_micros


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return _micros_between(start, end) / MICROS_PER_SECOND


def format_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(ts).cast("string"), ".", 1)


def to_instant(ts: ColumnOrName) -> Column:
    """Interpret ``ts`` as UTC. Watermarks require an instant and reject ``timestamp_ntz``."""
    return F.timestamp_micros(epoch_micros(ts))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))


def _micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )
