"""Numeric functions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest divisor of the absolute-percentage error (double epsilon, as a fixed literal).
APE_FLOOR = 2.22e-16


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values (and NULL) pass through."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def signed_ape(actual: Column, predicted: Column) -> Column:
    """|y - p| / y with the signed label as divisor; NULL (skipped by averages) when y is 0."""
    return F.try_divide(F.abs(actual - predicted), actual)


def floored_ape(actual: Column, predicted: Column) -> Column:
    """|y - p| / max(|y|, eps): finite even for a zero label."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(APE_FLOOR))
