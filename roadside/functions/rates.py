"""Exact percentages and rounded ratios.

Rates are computed with integer arithmetic so that rounding is exact: a
double quotient such as 23 / 160 * 100 = 14.374999... rounds to 14.37, while
the exact value 14.375 rounds half away from zero to 14.38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """SQL integer division `a div b` (truncates toward zero, bigint)."""
    return F.call_function("div", a, b)


def rounded_units(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """n / d in units of 10**-scale, rounded half away from zero (bigint).

    NULL when n or d is NULL or d is not positive.
    """
    nd = _col(n).cast("decimal(38,0)")
    dd = _col(d).cast("decimal(38,0)")
    # (2 * 10^s * |n| + d) div (2 * d) is |n| / d rounded half up in 10^-s units.
    magnitude = _int_div(F.abs(nd) * F.lit(2 * 10**scale) + dd, dd * 2)
    return F.when(dd > 0, magnitude * F.signum(nd).cast("bigint"))


def rounded_ratio(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """n / d rounded half away from zero to `scale` places, as double."""
    return (rounded_units(n, d, scale) / F.lit(10**scale)).cast("double")


def pct_units(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """100 * n / d in units of 10**-scale (bigint), for exact ordering and sums."""
    return rounded_units(_col(n).cast("decimal(38,0)") * 100, d, scale)


def pct(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """100 * n / d rounded half away from zero to `scale` places, as double."""
    return (pct_units(n, d, scale) / F.lit(10**scale)).cast("double")


def count_true(c: Column | str) -> Column:
    """Rows where a boolean column is true; NULL and false add nothing (bigint)."""
    return F.count_if(_col(c)).cast("bigint")


def count_false(c: Column | str) -> Column:
    """Rows where a boolean column is false; NULL adds nothing (bigint)."""
    return F.count_if(~_col(c)).cast("bigint")
