"""Epoch and calendar expressions.

Every function here yields ``timestamp_ntz`` values computed by arithmetic on
the epoch, so results never depend on the session time zone: an epoch is
always read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday numberings used by the different loaders:
#   sun1 - Sunday = 1 ... Saturday = 7 (lake and football jobs)
#   sun0 - Sunday = 0 ... Saturday = 6 (warehouse and scheduled loads)
#   mon0 - Monday = 0 ... Sunday = 6   (row-by-row loader)
WEEKDAY_NUMBERINGS = ("sun1", "sun0", "mon0")

_UNITS = {"s": "SECOND", "ms": "MILLISECOND", "us": "MICROSECOND"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_timestamp(c, unit: str = "ms") -> Column:
    """Epoch seconds, milliseconds or microseconds as a UTC ``timestamp_ntz``, keeping the fraction."""
    return F.timestamp_add(_UNITS[unit], _col(c).cast("long"), _epoch_ntz())


def epoch_to_second(c) -> Column:
    """Epoch milliseconds to the UTC ``timestamp_ntz`` of ``floor(ms / 1000)`` seconds."""
    return F.timestamp_add("SECOND", F.floor(_col(c) / F.lit(1000)), _epoch_ntz())


def epoch_to_text(c, fraction: bool = False) -> Column:
    """Epoch milliseconds as UTC text.

    ``fraction=False`` gives ``yyyy-MM-dd HH:mm:ss`` with the milliseconds
    dropped. ``fraction=True`` appends ``.`` and six digits (milliseconds times
    1000) unless the milliseconds are zero, when the text has no fraction.
    """
    ms = _col(c)
    seconds_text = F.date_format(epoch_to_second(ms), "yyyy-MM-dd HH:mm:ss")
    if not fraction:
        return seconds_text
    millis = F.pmod(ms, F.lit(1000))
    return F.when(millis == 0, seconds_text).otherwise(
        F.concat(seconds_text, F.lit("."), F.lpad((millis * 1000).cast("string"), 6, "0"))
    )


def weekday_number(ts, numbering: str = "sun1") -> Column:
    """Day of week of a timestamp or date in one of :data:`WEEKDAY_NUMBERINGS`."""
    t = _col(ts)
    if numbering == "sun1":
        return F.dayofweek(t)
    if numbering == "sun0":
        return F.dayofweek(t) - 1
    if numbering == "mon0":
        return F.weekday(t)
    raise ValueError(f"unknown weekday numbering {numbering!r}; use one of {WEEKDAY_NUMBERINGS}")


def calendar_parts(ts, weekday: str = "sun1") -> list[Column]:
    """Hour, day of month, ISO-8601 week, month, calendar year and weekday of ``ts``.

    All parts are ``int``. The ISO week of 2024-12-30 is 1 while its year stays
    2024: ``year`` is the calendar year, not the ISO week-numbering year.
    """
    t = _col(ts)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_number(t, weekday).cast("int").alias("weekday"),
    ]


def text_to_utc_timestamp(c) -> Column:
    """Read a date or date-time text once as an instant; return it as UTC ``timestamp_ntz``.

    ``YYYY-MM-DD`` is midnight UTC. A text with a time and an offset is shifted to UTC; a
    space may stand for the ``T``, seconds may have a fraction, and the offset may be
    ``+01:00``, ``+0100``, ``+01`` or ``Z``. Texts of another shape give NULL. The
    session zone plays no part.
    """
    text = _col(c)
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    with_offset = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}(:?\d{2})?|Z)$")
    spelled = F.regexp_replace(F.regexp_replace(text, r"([+-]\d{2})$", "$1:00"), r"(:\d{2}(?:\.\d+)?[+-]\d{2})(\d{2})$", "$1:$2")
    plain = F.when(date_only, text)
    shifted = F.when(with_offset, spelled).try_cast("timestamp")
    return F.coalesce(plain.try_cast("timestamp_ntz"), epoch_to_timestamp(F.unix_micros(shifted), "us"))
