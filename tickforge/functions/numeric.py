"""Decimal rounding rules shared by staging and the marts.

Values are stored as ``decimal(18,4)``.  A double is first cast to
``decimal(28,10)`` (ten places are enough to settle every tie a double can
hold at these magnitudes) and then rounded to four places, halves away from
zero.  Going through ten places first keeps Spark and other SQL engines in
agreement near ties; a direct cast to four places does not.  Casts use
``try_cast`` so NaN, infinities and values too large for the target give NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(18,4)"
DEC2 = "decimal(18,2)"


def r4(c: Column) -> Column:
    """Round a double (or decimal) to a ``decimal(18,4)``, halves away from zero."""
    return F.round(c.try_cast("decimal(28,10)"), 4).try_cast(DEC)


def round_dec(c: Column, places: int = 4, target: str = DEC) -> Column:
    """Round a decimal expression half away from zero and fit it to ``target``."""
    return F.round(c, places).try_cast(target)


def mean4(c: Column) -> Column:
    """Mean of a decimal column to four places, NULLs skipped.

    ``sum / count`` keeps 14 places before the final rounding; Spark's ``avg``
    of a decimal rounds to 8 places first, which can flip the fourth place.
    """
    return round_dec(F.try_divide(F.sum(c), F.count(c)))


def percent_change4(new: Column, old: Column) -> Column:
    """``(new - old) * 100 / old`` to four places; NULL when ``old`` is 0 or NULL."""
    return round_dec(F.try_divide((new - old) * F.lit(100), old))


def round_double4(c: Column) -> Column:
    """A double rounded to four places, halves away from zero, kept a double.

    Uses a wide decimal so large finite values keep their rounded value;
    NaN and infinities give NULL.
    """
    return F.round(c.try_cast("decimal(38,10)"), 4).cast("double")
