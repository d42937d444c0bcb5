"""Numeric expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Floating NaN becomes NULL; Spark orders NaN above every number otherwise."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, floating: bool = False) -> Column:
    """NULL, or NaN for floating columns."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def clip(c: Column, lo, hi) -> Column:
    """Limit to ``[lo, hi]``; NULL stays NULL (``greatest``/``least`` would not keep it)."""
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def truncate_to_int(c: Column) -> Column:
    """Drop the fraction, toward zero."""
    return c.cast("bigint")


def scale_by_percent(c: Column, percent, precision: int = 16, scale: int = 4) -> Column:
    """``c * (1 + percent / 100)`` exactly, in decimal arithmetic, without rounding."""
    factor = Decimal(1) + Decimal(str(percent)) / Decimal(100)
    return (c * F.lit(factor)).cast(f"decimal({precision},{scale})")


def round_half_up(c: Column, places: int = 2, precision: int = 10) -> Column:
    """Round to ``places`` with halves away from zero and fit ``decimal(precision, places)``.

    Overflow raises under ANSI mode, so a value that no longer fits fails the job.
    """
    return F.round(c, places).cast(f"decimal({precision},{places})")
