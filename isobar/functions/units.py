"""Unit conversions and missing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions._cols import as_col


def fahrenheit_to_celsius(col) -> Column:
    """Subtract 32 and multiply by 5/9."""
    return (as_col(col) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def nan_to_null(col) -> Column:
    """NaN becomes null, so aggregates skip it instead of turning NaN."""
    c = as_col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
