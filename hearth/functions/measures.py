"""Aggregate expressions shared by the marts.

Percentiles use ``percentile_approx`` with accuracy 10,000: a mergeable sketch, so every map task
sends one small sketch per group and a hot group never concentrates raw rows in one task. The
result is an input value (1, 2, 3, 4 -> 2) and is exact for groups of up to 10,000 values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTILE_ACCURACY = 10_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false. bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def share_where(cond: Column, scale: int = 4) -> Column:
    """count_where over all rows of the group, rounded."""
    return F.round(count_where(cond) / F.count(F.lit(1)), scale)


def pct_where(cond: Column, scale: int = 2) -> Column:
    """100 * count_where over all rows of the group, rounded."""
    return F.round(F.lit(100.0) * count_where(cond) / F.count(F.lit(1)), scale)


# Exact type for averaging: sums of doubles depend on summation order, which changes with the
# partitioning; a decimal sum does not, so a rounded mean is the same on every run.
MEAN_DECIMAL = "decimal(28,8)"


def mean(col: Column | str, scale: int = 2) -> Column:
    """Mean of non-NULL values, rounded half away from zero, as a double.

    Averaged as a decimal so the result does not depend on row order; values keep 8 decimals. A group
    with a value too large for that is averaged as doubles, with all its values.
    """
    value = _c(col)
    exact = value.try_cast(MEAN_DECIMAL)
    return F.when(F.count(exact) == F.count(value), F.round(F.avg(exact), scale).cast("double")).otherwise(F.round(F.avg(value.cast("double")), scale))


def median(col: str, scale: int | None = 2, accuracy: int = PERCENTILE_ACCURACY,
           exact: bool = False) -> Column:
    """Lower (discrete) median: the smallest value with at least half of the values at or below it.

    ``exact=True`` uses ``percentile_disc``, which sorts each group's values in one task; keep it for
    groups of bounded size (the sketch is exact up to ``accuracy`` values anyway).
    """
    m = discrete_percentile(col, 0.5) if exact else F.percentile_approx(_c(col), 0.5, accuracy)
    return F.round(m, scale) if scale is not None else m


def discrete_percentile(col: str, fraction: float) -> Column:
    """Exact discrete percentile (``percentile_disc``) of a named column within each group."""
    return F.expr(f"percentile_disc({float(fraction)}) WITHIN GROUP (ORDER BY `{col}`)")


def quantiles(col: Column | str, fractions: Sequence[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """One sketch for several discrete percentiles of the same column; returns an array."""
    return F.percentile_approx(_c(col), list(fractions), accuracy)


def stddev(col: Column | str, scale: int = 2) -> Column:
    """Sample standard deviation, rounded; NULL for a single row."""
    return F.round(F.stddev_samp(_c(col)), scale)
