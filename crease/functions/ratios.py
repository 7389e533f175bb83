"""Guarded divisions.

The same word names different formulas in different studies, so each helper
says what happens to a zero or missing denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_numerator(num: Column, den: Column) -> Column:
    """``num / den``; the numerator itself when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den).otherwise(num.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_min_one(num: Column, den: Column) -> Column:
    """``num / den``, dividing by 1 when the denominator is 0 or NULL."""
    d = F.coalesce(den, F.lit(0))
    return num.cast("double") / F.when(d == 0, F.lit(1)).otherwise(d)


def round_half_even_2(x: Column) -> Column:
    """Scales by 100, rounds to the nearest integer with halves to even, scales back.

    ``rint`` rounds the scaled double itself, so 109/200 gives 0.55 and 1/8
    gives 0.12, which neither ``round`` nor ``bround`` at two places does.
    """
    return F.rint(x * 100) / 100
