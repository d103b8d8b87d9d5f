"""Exact rates, means and scores.

Rates and scores are held as integers in units of 10^-4 (or cents) and rounded
half up with integer arithmetic, then turned into a double at the very end.
This avoids the double rounding that decimal division and floating point
would introduce on large groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.config import BAND_HIGH_FROM, BAND_MEDIUM_FROM, HIGH_BAND, LOW_BAND, MEDIUM_BAND

RATE_UNITS = 10_000  # rates and scores are kept in ten-thousandths


def half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """round_half_up(numerator / denominator) for integers with numerator >= 0, denominator > 0.

    NULL when the denominator is zero or NULL.  Uses decimal(38,0) so large sums never overflow, and
    integer division, since a decimal quotient is itself rounded.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    return F.when(d > 0, F.call_function("div", n * 2 + d, d * 2).cast("decimal(38,0)"))


def ratio_4dp(count: Column, total: Column) -> Column:
    """count / total in ten-thousandths, rounded half up (an integer column)."""
    return half_up_ratio(count.cast("long") * RATE_UNITS, total).cast("long")


def units_to_double(units: Column) -> Column:
    """Ten-thousandths to the nearest double."""
    return units.cast("double") / F.lit(float(RATE_UNITS))


def mean_cents_half_up(sum_amount: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of a decimal(_, 2) sum over a count, rounded half up to ``scale`` places.

    The sum is handled as signed cents; halves round away from zero as Spark's
    ROUND does.
    """
    cents = (sum_amount * 100).cast("decimal(38,0)")
    magnitude = half_up_ratio(F.abs(cents), count)
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return (signed / 100).cast(f"decimal(38,{scale})")


def band(score: Column, high: str = BAND_HIGH_FROM, medium: str = BAND_MEDIUM_FROM) -> Column:
    """alto at or above ``high``, medio at or above ``medium``, else bajo (NULL scores are bajo)."""
    s = score.cast("decimal(38,10)")
    return (
        F.when(s >= F.lit(high).cast("decimal(38,10)"), F.lit(HIGH_BAND))
        .when(s >= F.lit(medium).cast("decimal(38,10)"), F.lit(MEDIUM_BAND))
        .otherwise(F.lit(LOW_BAND))
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def weighted_units(*terms: tuple[int, Column]) -> Column:
    """sum(weight_tenths * units) / 10, rounded half up; weights in tenths, units in 10^-4.

    Exact for the non-negative rates and factors the risk scores combine.
    """
    total = None
    for weight, units in terms:
        t = units.cast("long") * weight
        total = t if total is None else total + t
    return F.floor((total + 5) / 10).cast("long")
