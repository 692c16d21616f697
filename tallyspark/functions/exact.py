"""Exact decimal arithmetic as Spark column expressions.

Money is ``decimal(10,2)`` and every percentage is rounded once, half away
from zero. Spark's decimal division keeps a bounded number of fraction digits
(and fewer still once precision runs past 38), so a quotient can be rounded
twice and land on the wrong side of a ``.xx5`` boundary. These helpers turn
both operands into whole numbers and divide with integer arithmetic, which is
exact for any magnitude that fits ``decimal(38,0)``.

All helpers return plain ``Column`` expressions, so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _whole(c: Column) -> Column:
    return c.cast(WHOLE)


def rounded_quotient(num: Column, den: Column, scale: int, result_type: str, whole: str = WHOLE) -> Column:
    """``round(num / den, scale)``, half away from zero, computed exactly.

    ``num`` and ``den`` must hold whole numbers. The result is NULL when
    either input is NULL or ``den`` is 0. ``whole`` is the integer type used
    for the arithmetic: ``decimal(38,0)`` by default, or ``bigint`` (much
    faster) when the caller knows ``|num| * 2 * 10**scale`` fits in 63 bits.
    """
    n, d = num.cast(whole), den.cast(whole)
    twice_den = F.abs(d) * F.lit(2)
    units = F.call_function("div", F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), twice_den)
    signed = F.when((n < 0) == (d < 0), units).otherwise(-units)
    value = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(result_type)
    return F.when(d != 0, value)


def cents(amount: Column) -> Column:
    """A 2-place decimal as a whole number of hundredths."""
    return _whole(amount * F.lit(100))


def pct_change(actual: Column, projected: Column, scale_in: int = 2, row_level: bool = False) -> Column:
    """``(actual - projected) * 100 / projected`` rounded once to 2 places.

    Both inputs share ``scale_in`` fraction digits (2 for money, 0 for counts).
    The sign follows the signed projection; a zero projection gives NULL.
    Result type ``decimal(18,2)``. ``row_level`` selects 64-bit arithmetic
    for single ``decimal(10,2)`` amounts or ``int`` counts; totals use the
    default 38-digit arithmetic.
    """
    factor = F.lit(10**scale_in)
    if row_level:
        # decimal(10,2) money or int counts: |a - p| * 100 * 200 stays far below 2**63
        a, p = (actual * factor).cast("bigint"), (projected * factor).cast("bigint")
        return rounded_quotient((a - p) * F.lit(100), p, 2, "decimal(18,2)", whole="bigint")
    a = _whole(actual * factor)
    p = _whole(projected * factor)
    return rounded_quotient((a - p) * F.lit(100), p, 2, "decimal(18,2)")


def exact_mean(total: Column, count: Column, scale_in: int = 2, scale_out: int = 6,
               result_type: str = "decimal(22,6)") -> Column:
    """Mean of values with ``scale_in`` fraction digits from their exact sum and count,
    rounded half away from zero to ``scale_out`` places; NULL when ``count`` is 0."""
    units = _whole(total * F.lit(10**scale_in))
    return rounded_quotient(units, _whole(count) * F.lit(10**scale_in), scale_out, result_type)


def mean_of(values: Column, scale_in: int = 2, scale_out: int = 6,
            result_type: str = "decimal(22,6)") -> Column:
    """Aggregate: unweighted mean of the non-NULL ``values``, exact, rounded half away
    from zero. ``values`` are decimals with ``scale_in`` fraction digits."""
    return exact_mean(F.sum(values.cast("decimal(38,%d)" % scale_in)), F.count(values),
                      scale_in, scale_out, result_type)


def shortest_decimal(x: Column) -> Column:
    """A double read as its shortest decimal form (0.1 stays 0.1, not 0.1000000000000000055).

    The result is ``decimal(25,18)``: its product with a ``decimal(12,2)`` amount
    still has every digit, and a magnitude of ten million or more raises.
    """
    return x.cast(FACTOR)


FACTOR = "decimal(25,18)"


def times_factor_round(amount: Column, factor: Column, result_type: str = "decimal(10,2)") -> Column:
    """``amount * factor`` rounded half away from zero to 2 places, exactly.

    ``amount`` is a 2-place decimal and ``factor`` a ``decimal(25,18)``; the
    product keeps all 20 fraction digits, so only the final rounding happens.
    """
    product = amount.cast("decimal(12,2)") * factor.cast(FACTOR)
    return F.round(product, 2).cast(result_type)


def times_factor_trunc(count: Column, factor: Column) -> Column:
    """``count * factor`` truncated toward zero, as an int."""
    product = count.cast("decimal(12,0)") * factor.cast(FACTOR)
    return product.cast("bigint").cast("int")


def scaled_by_ratio_round(amount: Column, num: Column, den: Column,
                          result_type: str = "decimal(10,2)") -> Column:
    """``amount * num / den`` rounded half away from zero to 2 places, exactly.

    ``amount`` is a 2-place decimal; ``num`` and ``den`` hold whole numbers.
    Used where the factor is a fraction such as ``1 + k / days * drift``.
    """
    return rounded_quotient(cents(amount) * _whole(num), _whole(den) * F.lit(100), 2, result_type)


def scaled_by_ratio_trunc(count: Column, num: Column, den: Column) -> Column:
    """``count * num / den`` truncated toward zero, as an int."""
    q = F.call_function("div", _whole(count) * _whole(num), _whole(den))
    return F.when(den != 0, q.cast("int"))
