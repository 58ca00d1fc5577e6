"""Derived listing values: unit prices, flags, buckets and ratios.

Thresholds are parameters whose defaults are the published business rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.text import to_double

# Carpet-area units accepted as square feet (compared lower-cased); nothing is converted.
SQFT_UNITS = ("sq-ft", "sqft", "sq ft", "square feet")

# Price bands in rupees: exclusive upper edges and labels (L = lakh, 100,000; Cr = crore, 10,000,000).
PRICE_EDGES = (5_000_000, 10_000_000, 20_000_000, 50_000_000, 100_000_000)
PRICE_LABELS = ("<50L", "50L-1Cr", "1Cr-2Cr", "2Cr-5Cr", "5Cr-10Cr", "10Cr+")

# Covered-area bands in square feet: exclusive upper edges and labels.
AREA_EDGES = (500, 1000, 1500, 2500, 5000)
AREA_LABELS = ("<500 sqft", "500-999 sqft", "1000-1499 sqft", "1500-2499 sqft", "2500-4999 sqft", "5000+ sqft")

# Price per square foot outside [PPSF_MIN, PPSF_MAX], or area above AREA_MAX, is unusable for benchmarks.
PPSF_MIN = 500
PPSF_MAX = 100_000
AREA_MAX = 10_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unit_price(price: Column | str, area: Column | str, fallback: Column | str | None = None,
               scale: int = 2) -> Column:
    """price / area when area > 0, else ``fallback`` (or NULL); rounded half away from zero."""
    p, a = _c(price), _c(area)
    ratio = F.when(a > 0, p / a)
    if fallback is not None:
        ratio = ratio.otherwise(_c(fallback))
    return F.round(ratio, scale)


def area_in_unit(value: Column | str, unit: Column | str, accepted: Sequence[str] = SQFT_UNITS) -> Column:
    """The value as a double when the lower-cased unit is accepted; other units give NULL."""
    return F.when(F.lower(_c(unit)).isin(*accepted), to_double(value))


def usable_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Both present, in range, and not (0, 0). Never NULL."""
    la, lo = _c(lat), _c(lon)
    ok = (la.isNotNull() & lo.isNotNull() & la.between(-90, 90) & lo.between(-180, 180)
          & ~((la == 0) & (lo == 0)))
    return F.coalesce(ok, F.lit(False))


def bucketize(value: Column | str, edges: Sequence[float], labels: Sequence[str],
              null_label: str | None = None) -> Column:
    """Label by exclusive upper edges; values at or above the last edge get the last label.

    A NULL value gets ``null_label`` when given, else falls through every comparison to the
    last label (the behaviour of a plain ``when`` chain).
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    v = _c(value)
    expr = F.when(v.isNull(), F.lit(null_label)) if null_label is not None else None
    for edge, label in zip(edges, labels[:-1]):
        expr = F.when(v < edge, F.lit(label)) if expr is None else expr.when(v < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def capped_label(value: Column | str, cap: int = 4, suffix: str = " BHK", null_label: str = "Unknown") -> Column:
    """'<n> BHK' up to ``cap``, then '<cap+1>+ BHK'; NULL gets ``null_label``."""
    v = _c(value)
    return (F.when(v.isNull(), F.lit(null_label))
            .when(v <= cap, F.concat(v.cast("string"), F.lit(suffix)))
            .otherwise(F.lit(f"{cap + 1}+{suffix}")))


def outlier_flag(ppsf: Column | str, area: Column | str, low: float = PPSF_MIN, high: float = PPSF_MAX,
                 area_max: float = AREA_MAX) -> Column:
    """Three-valued OR: ppsf NULL, above ``high``, below ``low``, or area above ``area_max``."""
    p, a = _c(ppsf), _c(area)
    return p.isNull() | (p > high) | (p < low) | (a > area_max)


def mask_outliers(value: Column | str, flag: Column | str) -> Column:
    """The value when the flag is false; NULL when it is true or NULL."""
    return F.when(~_c(flag), _c(value))


def pct_difference(value: Column | str, base: Column | str, scale: int = 2) -> Column:
    """100 * (value - base) / base, rounded; NULL unless base > 0."""
    v, b = _c(value), _c(base)
    return F.when(b > 0, F.round(F.lit(100.0) * (v - b) / b, scale))


def dispersion_index(p25: Column | str, p50: Column | str, p75: Column | str, scale: int = 4) -> Column:
    """(p75 - p25) / median, rounded; NULL unless the median is positive."""
    lo, mid, hi = _c(p25), _c(p50), _c(p75)
    return F.when(mid > 0, F.round((hi - lo) / mid, scale))


def sample_confidence(count: Column | str, high: int = 20, medium: int = 5) -> Column:
    """'High' from ``high`` rows, 'Medium' from ``medium``, else 'Low'."""
    n = _c(count)
    return F.when(n >= high, F.lit("High")).when(n >= medium, F.lit("Medium")).otherwise(F.lit("Low"))


def coverage_score(pcts: Sequence[Column | str], scale: int = 2) -> Column:
    """Plain mean of already-rounded percentages."""
    cols = [_c(p) for p in pcts]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return F.round(total / F.lit(float(len(cols))), scale)


def score_band(score: Column | str, high: float = 85, medium: float = 65) -> Column:
    """'High' from ``high``, 'Medium' from ``medium``, else 'Low'."""
    s = _c(score)
    return F.when(s >= high, F.lit("High")).when(s >= medium, F.lit("Medium")).otherwise(F.lit("Low"))
