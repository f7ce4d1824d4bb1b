"""Exact rounding of ratios and money.

Money stays decimal end to end so sums do not depend on partition order.
Ratios of integers (mean ratings, success rates) are rounded with integer
arithmetic, never through a double, so a half is recognised exactly:
for ``n / d`` with ``d > 0`` the half-up value in units of ``10^-p`` is
``floor((2 * n * 10^p + d) / (2 * d))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for integral ``a`` and positive integral ``b``."""
    a = a.cast(_BIG)
    b = b.cast(_BIG)
    return ((a - F.pmod(a, b)) / b).cast(_BIG)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Null when ``den`` is null or zero.
    """
    scale = 10 ** places
    mag = F.abs(num.cast(_BIG))
    den = F.when(den != 0, den.cast(_BIG))
    q = _floor_div(mag * (2 * scale) + den, den * 2)
    signed = F.when(num.cast(_BIG) < 0, -q).otherwise(q)
    return (signed / F.lit(scale)).cast("double")


def ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half to even to ``places`` decimals, as a double."""
    scale = 10 ** places
    mag = F.abs(num.cast(_BIG))
    den = F.when(den != 0, den.cast(_BIG))
    twice = mag * (2 * scale) + den
    q = _floor_div(twice, den * 2)
    exact_half = F.pmod(twice, den * 2) == 0
    q = F.when(exact_half & (F.pmod(q, F.lit(2)) == 1), q - 1).otherwise(q)
    signed = F.when(num.cast(_BIG) < 0, -q).otherwise(q)
    return (signed / F.lit(scale)).cast("double")
