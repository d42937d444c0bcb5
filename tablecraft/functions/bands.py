"""Bucketing expressions.

Each band is a ``when`` chain built from edges, labels and the closed side of each edge,
so it stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(c: Column, edges: Sequence[float], labels: Sequence[str], right_closed: bool = False,
           otherwise: str | None = None) -> Column:
    """Label ``c`` by consecutive intervals between ``edges``.

    With ``right_closed`` False the intervals are ``[e_i, e_{i+1})``, otherwise
    ``(e_i, e_{i+1}]``. The last edge may be ``None`` for an open upper end. Values outside
    every interval, and NULL, get ``otherwise`` (NULL by default).
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        if right_closed:
            cond = c > F.lit(lo)
            if hi is not None:
                cond = cond & (c <= F.lit(hi))
        else:
            cond = c >= F.lit(lo)
            if hi is not None:
                cond = cond & (c < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return expr


# Price bands of the exploration cleaner: [0,100) Low, [100,300) Medium, [300,inf) High.
PRICE_BAND_EDGES = (0, 100, 300, None)
PRICE_BAND_LABELS = ("Low", "Medium", "High")

# Stay bands from minimum nights: [0,3) Short-term, [3,14) Medium-term, [14,inf) Long-term.
STAY_BAND_EDGES = (0, 3, 14, None)
STAY_BAND_LABELS = ("Short-term", "Medium-term", "Long-term")

# Passenger age groups, right edges closed: (0,17] Child, (17,34] Young Adult,
# (34,59] Adult, above 59 Senior.
AGE_BAND_EDGES = (0, 17, 34, 59, None)
AGE_BAND_LABELS = ("Child", "Young Adult", "Adult", "Senior")

# Seasons by month number.
SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Autumn"}


def price_band(price: Column) -> Column:
    """Low, Medium or High; negative or NULL price gives NULL."""
    return bucket(price, PRICE_BAND_EDGES, PRICE_BAND_LABELS)


def price_tier(price: Column) -> Column:
    """budget below 100, mid-range for [100, 300), luxury for anything else (NULL too)."""
    return (F.when(price < 100, F.lit("budget"))
            .when((price >= 100) & (price < 300), F.lit("mid-range"))
            .otherwise(F.lit("luxury")))


def stay_band(nights: Column) -> Column:
    """Short-term, Medium-term or Long-term; negative or NULL nights give NULL."""
    return bucket(nights, STAY_BAND_EDGES, STAY_BAND_LABELS)


def age_band(age: Column) -> Column:
    """Child, Young Adult, Adult or Senior; age 0, negative or NULL gives NULL."""
    return bucket(age, AGE_BAND_EDGES, AGE_BAND_LABELS, right_closed=True)


def availability_status(days: Column) -> Column:
    """Rarely below 50, Occasionally for 50..200, otherwise (NULL too) Highly Available."""
    return (F.when(days < 50, F.lit("Rarely Available"))
            .when((days >= 50) & (days <= 200), F.lit("Occasionally Available"))
            .otherwise(F.lit("Highly Available")))


def season_of_month(month: Column) -> Column:
    """Season name of a month number 1..12; other values give NULL."""
    expr = None
    for m, name in SEASONS.items():
        expr = F.when(month == m, F.lit(name)) if expr is None else expr.when(month == m, F.lit(name))
    return expr


def class_label(pclass: Column) -> Column:
    """1st, 2nd, 3rd for classes 1 to 3; other values as their digits."""
    return (F.when(pclass == 1, F.lit("1st")).when(pclass == 2, F.lit("2nd"))
            .when(pclass == 3, F.lit("3rd")).otherwise(pclass.cast("string")))
