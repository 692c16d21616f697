"""Orderings and small column helpers shared by the operators."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def arrival_order(revenue: str, attendance: str, ts: str = "loaded_at") -> list[Column]:
    """First delivery first; ties on the load time go to the smaller revenue,
    then the smaller attendance, NULLs last."""
    return [F.col(ts).asc(), F.col(revenue).asc_nulls_last(), F.col(attendance).asc_nulls_last()]


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        value = value.date()
    if isinstance(value, date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def as_timestamp(value) -> Column:
    """A timestamp literal from a ``datetime`` or an ISO string, read as UTC.

    A value without a zone offset is taken as UTC whatever the session time
    zone is, so cutoffs mean the same instant on every cluster.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    text = str(value).strip()
    if not (text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0):
        text += "Z"
    return F.lit(text).cast("timestamp")


def as_decimal(value) -> Column:
    """An exact decimal literal, so comparisons with money stay decimal."""
    return F.lit(Decimal(str(value)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(ts)
    days = F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY)
