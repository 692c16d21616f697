"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal


def normalize(value):
    """A comparable form of a result value (aware datetimes to naive UTC, floats rounded)."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
