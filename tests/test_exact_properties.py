"""Exactness of the rounding helpers against Python fractions, on generated values."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.exact import exact_mean, pct_change, times_factor_round, times_factor_trunc

CENTS = st.integers(min_value=-9_999_999_999, max_value=9_999_999_999)


def half_away(q: Fraction, places: int) -> Decimal:
    scaled = q * 10**places
    n = abs(scaled.numerator) * 2 + scaled.denominator
    units = n // (2 * scaled.denominator)
    units = units if scaled >= 0 else -units
    return Decimal(units).scaleb(-places)


def money(c: int) -> Decimal:
    return Decimal(c).scaleb(-2)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=300))
def test_pct_change_is_exact(spark, pairs):
    # boundary cases: exact .xx5 ties and the double-rounding trap
    pairs = pairs + [(115_000, 100_000), (114_995, 100_000), (-114_995, -100_000),
                     (5_749_769_548, 5_000_016_999), (1, 0), (0, 3)]
    df = spark.createDataFrame([(money(a), money(p)) for a, p in pairs], "a decimal(10,2), p decimal(10,2)")
    got = df.select(pct_change(F.col("a"), F.col("p"), row_level=True).alias("x"),
                    pct_change(F.col("a"), F.col("p")).alias("y")).collect()
    for (a, p), r in zip(pairs, got):
        want = None if p == 0 else half_away(Fraction(a - p, p) * 100, 2)
        assert r["x"] == want and r["y"] == want, (a, p, r, want)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=200))
def test_exact_mean_matches_fraction(spark, values):
    df = spark.createDataFrame([(money(v),) for v in values], "v decimal(18,2)")
    r = df.agg(exact_mean(F.sum(F.col("v").cast("decimal(38,2)")), F.count("v")).alias("m")).first()
    assert r["m"] == half_away(Fraction(sum(values), 100 * len(values)), 6)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**9), st.integers(min_value=-150, max_value=150),
                          st.integers(min_value=0, max_value=10**6)), min_size=20, max_size=200))
def test_factor_rounding_and_truncation(spark, rows):
    data = [(money(c), Decimal(f) / 100 + 1, n) for c, f, n in rows]
    df = spark.createDataFrame(data, "amount decimal(10,2), factor decimal(20,18), n int")
    got = df.select(times_factor_round(F.col("amount"), F.col("factor"), "decimal(12,2)").alias("r"),
                    times_factor_trunc(F.col("n"), F.col("factor")).alias("t")).collect()
    for (amount, factor, n), r in zip(data, got):
        q = Fraction(amount) * Fraction(factor)
        assert r["r"] == half_away(q, 2)
        t = Fraction(n) * Fraction(factor)
        assert r["t"] == (t.numerator // t.denominator if t >= 0 else -((-t.numerator) // t.denominator))
