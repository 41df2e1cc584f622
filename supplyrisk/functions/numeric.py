"""Exact arithmetic on Spark columns.

Floating-point sums depend on the order in which partitions are combined, and
a mean that drifts by one unit in the last place can turn a constant factor
into a spread one. Fractional measures are therefore summed in fixed point:
each value becomes a whole number of units (10^-scale) split into a high and a
low long, so that neither sum can overflow for any realistic group size; the parts are recombined once per group as a decimal. Means are
one decimal division with 18 decimals, cast to double, so equal inputs always
give exactly equal means. Scores carry two decimals, so their sums and means
are taken in integer hundredths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits kept in the low part of a fixed-point value. The high part is a long too,
# so a value may have up to 2^87 units; partial sums are merged as decimals.
LOW_BITS = 24


def score_hundredths(score: Column) -> Column:
    """A two-decimal score as a whole number of hundredths."""
    return F.rint(score * 100).cast("long")


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Unrounded mean score from a sum of hundredths and a count; null if empty."""
    return F.try_divide(total.cast("double"), (count * 100).cast("double"))


def rounded_mean_of_hundredths(total: Column, count: Column) -> Column:
    """Mean score rounded to two decimals, exact halves away from zero.

    With ``S`` hundredths over ``n`` values the rounded mean in hundredths is
    ``floor((2S + n) / 2n)`` for ``S >= 0`` and its mirror below zero; the
    division is exact integer arithmetic, so ties are decided exactly.
    """
    up = floor_div(total * 2 + count, count * 2)
    down = -floor_div(-total * 2 + count, count * 2)
    hundredths = F.when(total >= 0, up).otherwise(down)
    return F.when(count > 0, hundredths.cast("double") / 100)


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of longs by a positive long."""
    remainder = F.pmod(numerator, denominator)
    return F.call_function("div", numerator - remainder, denominator)
