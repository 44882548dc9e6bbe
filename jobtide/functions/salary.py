"""Salary arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values below this are hourly rates; a work year has this many hours.
HOURLY_BELOW = 1000
HOURS_PER_YEAR = 2080


def annualize(c: Column, below: float = HOURLY_BELOW, hours: int = HOURS_PER_YEAR) -> Column:
    """Treat a bound under ``below`` (negatives too) as hourly and scale it to a year.

    Each bound is judged on its own, so a range can end up inverted.
    """
    return F.when(c < below, c * hours).otherwise(c)


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """Mean of both bounds, else the one present, else NULL."""
    return F.coalesce((lo + hi) / 2, lo, hi)


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half away from zero on its decimal value.

    Going through DECIMAL(24,6) makes 2.5 -> 3 and -2.5 -> -3 regardless of
    binary representation noise past the sixth place.
    """
    return F.round(c.cast("decimal(24,6)"), places).cast("double")
