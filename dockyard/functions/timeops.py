"""Zone-less time functions and scan-friendly time predicates.

Day and month starts are computed through ``date`` casts, which never consult
the session time zone, so results do not depend on it.  Predicates are built as
raw half-open ranges on the timestamp column, which Spark pushes into the
Parquet scan; a predicate on a truncated value would not reach the scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.schemas import TIME


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts: Column | str) -> Column:
    """Midnight of a zone-less timestamp's day."""
    return _col(ts).cast("date").cast(TIME)


def month_start(ts: Column | str) -> Column:
    """First instant of a zone-less timestamp's calendar month."""
    return F.trunc(_col(ts).cast("date"), "MM").cast(TIME)


def parse_day(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Read a day or instant given as text (``YYYY-MM-DD[ HH:MM:SS]``)."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value.strip())


_ISO_INSTANT = re.compile(
    r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"\s*(Z|[+-]\d{2}:?\d{2})?\s*$")


def parse_zone_less_literal(text: str) -> dt.datetime:
    """Read an ISO instant literal as zone-less, discarding any offset.

    ``'2024-01-01T00:00:00Z'`` reads as 2024-01-01 00:00, as a zone-less
    column compared with that literal would see it.
    """
    m = _ISO_INSTANT.match(text)
    if not m:
        raise ValueError(f"not an ISO instant: {text!r}")
    y, mo, d, h, mi, s, frac = m.groups()[:7]
    micros = int((frac or "0").ljust(6, "0"))
    return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """The instant ``months`` calendar months after a month start."""
    total = value.year * 12 + value.month - 1 + months
    return value.replace(year=total // 12, month=total % 12 + 1)


def time_literal(value: dt.datetime) -> Column:
    """A zone-less time literal.

    Built from its text, because a Python datetime literal is a zoned
    timestamp and casting it would shift it by the session time zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast(TIME)


def in_range(ts: Column | str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= ts < hi``; NULL times never match."""
    c = _col(ts)
    return (c >= time_literal(lo)) & (c < time_literal(hi))


def in_days(ts: Column | str, first_day, last_day) -> Column:
    """Whole days from ``first_day`` through ``last_day``, both included."""
    lo = parse_day(first_day)
    hi = parse_day(last_day) + dt.timedelta(days=1)
    return in_range(ts, lo.replace(hour=0, minute=0, second=0, microsecond=0),
                    hi.replace(hour=0, minute=0, second=0, microsecond=0))


def in_month(ts: Column | str, month_literal: str) -> Column:
    """Rows whose month starts at the given instant.

    Equivalent to ``month_start(ts) = literal`` but written as a range so the
    scan can skip row groups.  A literal that is not a month start matches no
    row.
    """
    lo = parse_zone_less_literal(month_literal)
    if (lo.day, lo.hour, lo.minute, lo.second, lo.microsecond) != (1, 0, 0, 0, 0):
        return F.lit(False)
    return in_range(ts, lo, add_months(lo, 1))
