"""Yes/No flags as exported by HR systems.

Flags such as ``Attrition`` and ``OverTime`` arrive with stray case and
surrounding white space (``yes``, ``NO``, ``Yes ``).  Every test of a flag goes
through these helpers so that the matching rule lives in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters stripped from both ends of a flag before comparing it.
FLAG_WHITESPACE = " \t\r\n"


def _cleaned(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(FLAG_WHITESPACE)))


def is_yes(col: Column | str) -> Column:
    """True when the flag reads 'yes' ignoring case and surrounding white space; NULL gives False."""
    return F.coalesce(_cleaned(col) == F.lit("yes"), F.lit(False))


def is_no(col: Column | str) -> Column:
    """True when the flag reads 'no' ignoring case and surrounding white space; NULL gives False."""
    return F.coalesce(_cleaned(col) == F.lit("no"), F.lit(False))


def normalized_yes_no(col: Column | str) -> Column:
    """'Yes' or 'No' when the flag matches one of them loosely, else the stored value (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = _cleaned(c)
    return (
        F.when(cleaned == F.lit("yes"), F.lit("Yes"))
        .when(cleaned == F.lit("no"), F.lit("No"))
        .otherwise(c)
    )


def indicator(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
