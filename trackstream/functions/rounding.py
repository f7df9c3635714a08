"""Rounding and exact aggregates of 4-decimal measures.

Spark's ``round`` and ``bround`` round the shortest decimal text of a double,
half away from zero and half to even.  Means of 4-decimal values often land
exactly on a tie, where a floating-point mean would round by accident; the
exact forms below sum whole numbers of 1e-4 units instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 10_000
# Sums of squares of larger values would not fit a decimal.
LARGEST_EXACT = 1e6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, decimals: int = 4) -> Column:
    return F.round(_col(c), decimals)


def round_half_even(c, decimals: int = 4) -> Column:
    return F.bround(_col(c), decimals)


def scaled_units(c) -> Column:
    """A 4-decimal double as a whole number of 1e-4 units.

    Null, NaN and values beyond ``LARGEST_EXACT`` give null; aggregates that
    meet one fall back to floating point, so no value is left out.
    """
    return F.when(F.abs(_col(c)) <= LARGEST_EXACT, F.round(_col(c) * F.lit(float(SCALE))).cast("long"))


def exact_or_plain(exact: Column, plain, units_count, values_count) -> Column:
    """``exact`` if every non-null value had exact units, else the ``plain`` floating-point result, rounded."""
    return F.when(_col(units_count) == _col(values_count), exact).otherwise(F.round(_col(plain), 4))


def _div_half_away(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, rounded half away from zero, exactly."""
    a = F.abs(num)
    q = a.cast("decimal(38,0)") - F.pmod(a, den).cast("decimal(38,0)")
    q = (q / den).cast("decimal(38,0)")
    r = F.pmod(a, den)
    up = F.when(r * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    return F.signum(num).cast("decimal(38,0)") * (q + up)


def exact_mean(units_sum, units_count) -> Column:
    """Mean of 4-decimal values from their exact unit sum, rounded half away to 4 decimals.

    ``units_sum`` is ``sum(scaled_units(x))`` as a decimal and ``units_count``
    the number of non-null values; the mean is null when there is none.
    """
    s, n = _col(units_sum).cast("decimal(38,0)"), _col(units_count).cast("decimal(38,0)")
    return F.when(n > 0, _div_half_away(s, n).cast("double") / F.lit(float(SCALE)))


def exact_stddev_samp(units_sum, units_sq_sum, units_count, decimals: int = 4) -> Column:
    """Sample standard deviation from exact unit sums, rounded half away.

    The numerator ``n * sum(k^2) - sum(k)^2`` is formed in decimal arithmetic,
    so no cancellation error enters before the square root.  Null under two
    values.
    """
    s = _col(units_sum).cast("decimal(38,0)")
    q = _col(units_sq_sum).cast("decimal(38,0)")
    n = _col(units_count).cast("decimal(38,0)")
    num = (n * q - s * s).cast("double")
    var_units = num / (n * (n - 1)).cast("double")
    return F.when(n >= 2, F.round(F.sqrt(var_units) / F.lit(float(SCALE)), decimals))
