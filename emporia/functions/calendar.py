"""Calendar parts of instants, independent of the session time zone.

A ``TIMESTAMP`` is an instant; its year, month or day depend on a zone.  Spark's ``year`` and
friends use the session zone, so the same job would give different parts on machines set to
different zones.  These helpers first turn the instant into the wall-clock time of an explicit
zone (``TIMESTAMP_NTZ``), whose parts no longer depend on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: str | Column, tz: str = "UTC") -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of instant ``ts`` in zone ``tz``; null stays null."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())
    if tz.upper() in ("UTC", "Z", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(ts: str | Column, tz: str = "UTC") -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def year_month(ts: str | Column, tz: str = "UTC") -> Column:
    """The month of instant ``ts`` in zone ``tz`` as text 'yyyy-MM'."""
    return F.date_format(wall_clock(ts, tz), "yyyy-MM")


def date_start_instant(d: str | Column, tz: str = "UTC") -> Column:
    """The instant at which calendar date ``d`` starts in zone ``tz`` (as ``TIMESTAMP``)."""
    ntz = _col(d).cast("timestamp_ntz")
    if tz.upper() not in ("UTC", "Z", "+00:00"):
        ntz = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    return F.timestamp_micros(_ntz_micros(ntz))


def _ntz_micros(ntz: Column) -> Column:
    # microseconds between the UTC epoch and a UTC wall-clock time
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from instant ``start`` to instant ``end`` (negative if reversed)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from instant ``start`` to instant ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(86_400_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from instant ``start`` to instant ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)


def with_calendar_parts(df, ts: str = "order_purchase_timestamp", tz: str = "UTC"):
    """Add integer ``year``, ``month`` (1-12) and ``day`` (1-31) of ``ts`` in zone ``tz``."""
    wc = wall_clock(ts, tz)
    return df.withColumns(
        {
            "year": F.year(wc).cast("int"),
            "month": F.month(wc).cast("int"),
            "day": F.dayofmonth(wc).cast("int"),
        }
    )
