"""Numeric helpers: NaN handling, half-even rounding to hundredths and order-independent means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that it counts as a missing value everywhere."""
    return F.nanvl(c, F.lit(None).cast("double"))


def hundredths(c: Column) -> Column:
    """Round a double to hundredths, half to even on the value times 100 (0.125 -> 0.12, 0.545 -> 0.55)."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def mean(c: Column) -> Column:
    """Mean of the non-null values, null when there are none.

    The sum is exact for decimals and integers, so the result does not depend on how rows are partitioned.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def share(condition: Column) -> Column:
    """Fraction of rows for which the condition holds (null counts as false); null for no rows."""
    hits = F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0)))
    return F.try_divide(hits.cast("double"), F.count(F.lit(1)).cast("double"))


# Resolution of fixed_point_mean: each double term is rounded to a multiple of 10^-9 before it is summed.
FIXED_POINT_SCALE = 1e9


def fixed_point_terms(c: Column) -> Column:
    """A double term as an exact integer count of 10^-9 units, so that sums are exact and order-free."""
    return (c * F.lit(FIXED_POINT_SCALE)).cast("decimal(38,0)")


def fixed_point_mean(c: Column) -> Column:
    """Mean of a double expression, accumulated exactly in units of 10^-9.

    Summing doubles gives results that vary in the last bits with task order; this keeps the mean repeatable across
    runs, partitionings and engines, at a cost of at most 5 x 10^-10.
    """
    return F.try_divide(
        F.sum(fixed_point_terms(c)).cast("double"),
        F.count(c).cast("double") * F.lit(FIXED_POINT_SCALE),
    )
