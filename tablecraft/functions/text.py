"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ignore_case(c: Column, needle: str) -> Column:
    """Substring match after lower-casing both sides; NULL text does not match."""
    return F.coalesce(F.lower(c).contains(needle.lower()), F.lit(False))


def concat_label(*parts: Column, sep: str = " ") -> Column:
    """Cast each part to text and join them with ``sep``."""
    return F.concat_ws(sep, *[p.cast("string") for p in parts])
