"""Numeric expressions: half-even rounding, guarded percentages, lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even, unscale.

    This is how pandas and NumPy round doubles (6.25 -> 6.2), and it
    differs from Spark's ``round`` (half up) and ``bround`` (exact decimal
    ties).  The result is a double.
    """
    scale = float(10**places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def guarded_percentage(numerator: Column, denominator: Column) -> Column:
    """numerator / max(denominator, 1) * 100, as a double."""
    return numerator.cast("double") / F.greatest(denominator.cast("double"), F.lit(1.0)) * F.lit(100.0)


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; Spark treats NaN as a value greater than any number."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col.cast("double"))


def lookup(col: Column, mapping: Mapping[str, object]) -> Column:
    """Map a label to a constant; labels outside the mapping give null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), col)
