"""Exact rounding of ratios of whole numbers.

Rounding a double such as ``23 / 160 * 100`` can land on the wrong side of a
half, so rates and means are rounded from the exact fraction in whole numbers of
up to 38 digits, and only the final, already rounded value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: Column) -> Column:
    # Integral division of longs, truncating toward zero.
    return F.call_function("div", a, b)


def round_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """scale x num / den rounded half away from zero to ``places`` decimals, as a double.

    NULL when ``den`` is 0 or NULL, or ``num`` is NULL.  ``num`` and ``den`` must
    be whole numbers; ``den`` is a count, so it is non-negative.
    """
    factor = scale * 10**places
    n = _as_col(num).cast("decimal(38,0)") * F.lit(factor)
    d = F.nullif(_as_col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = _idiv(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed / F.lit(10**places)).cast("double")


def round_ratio_half_even(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """scale x num / den rounded half to even to ``places`` decimals, as a double.

    This is the rounding of Python's ``round`` and of NumPy applied to the exact
    fraction.  NULL when ``den`` is 0 or NULL, or ``num`` is NULL.
    """
    factor = scale * 10**places
    n = _as_col(num).cast("decimal(38,0)") * F.lit(factor)
    d = F.nullif(_as_col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    a = F.abs(n)
    q = _idiv(a, d)
    twice_rem = (a - q * d) * 2
    up = (twice_rem > d) | ((twice_rem == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return (signed / F.lit(10**places)).cast("double")
