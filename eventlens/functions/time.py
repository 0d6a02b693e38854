"""Time expressions: epoch conversion, window indices, local days and labels.

Window arithmetic is done on integer epoch values, so results do not depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

# Display pattern for window ends and report headers.
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Day-first access-log time, as written by the web servers.
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds as a timestamp (milliseconds are kept)."""
    c = _col(epoch)
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(_col(ts))


def window_start_s(epoch_s, size_s: int) -> Column:
    """Start, in epoch seconds, of the epoch-aligned tumbling window holding the time."""
    c = _col(epoch_s)
    return F.floor(c / F.lit(size_s)).cast("long") * F.lit(size_s)


def pane_index(epoch, slide: int) -> Column:
    """Index of the slide-sized pane holding the time (same unit as ``slide``)."""
    return F.floor(_col(epoch) / F.lit(slide)).cast("long")


def local_day(epoch_s, offset_s: int = 8 * HOUR) -> Column:
    """Calendar date of the time shifted by ``offset_s`` (UTC+8 by default)."""
    c = _col(epoch_s)
    return F.date_from_unix_date(F.floor((c + F.lit(offset_s)) / F.lit(DAY)).cast("int"))


def local_day_start(day, offset_s: int = 8 * HOUR) -> Column:
    """The UTC instant a local day begins."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(DAY) - F.lit(offset_s))


def window_end_label(ts, offset_s: int = 0) -> Column:
    """A timestamp as display text, in UTC or shifted by ``offset_s``.

    Needs the session zone to be UTC (see ``session.use_utc``).
    """
    c = _col(ts)
    if offset_s:
        c = F.timestamp_seconds(F.unix_seconds(c) + F.lit(offset_s))
    return F.date_format(c, LABEL_FORMAT)


def log_time(text) -> Column:
    """Strict day-first log time in UTC, or NULL.

    The text must have exactly the shape dd/MM/yyyy:HH:mm:ss and name a real
    calendar instant; a zone suffix is added so the result does not depend on
    the session zone.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(LOG_TIME_FORMAT + "X"))
    return F.when(t.rlike(LOG_TIME_SHAPE), parsed)
