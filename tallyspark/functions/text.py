"""Display text built with Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(amount: Column) -> Column:
    """'$' and the amount rounded half to even to whole units, grouped by
    thousands, with '-' before the digits when negative: '$1,234,568'."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def percent_label(pct: Column) -> Column:
    """The value rounded half to even to one place, then '%'; NULL gives 'nan%'.

    A value below zero keeps its '-' when it rounds to zero: -0.04 gives '-0.0%'.
    """
    rounded = F.bround(pct, 1)
    lost_sign = F.when((pct < 0) & (rounded == 0), "-").otherwise("")
    return F.concat(F.coalesce(F.concat(lost_sign, rounded.cast("string")), F.lit("nan")), F.lit("%"))


def iso_day(d: Column) -> Column:
    """A date as YYYY-MM-DD."""
    return F.date_format(d, "yyyy-MM-dd")
