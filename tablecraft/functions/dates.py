"""Date parsing and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_date(text: Column) -> Column:
    """Lenient parse: the date when ``text`` is exactly yyyy-MM-dd naming a real day.

    Padded text, other layouts, impossible days, empty text and ``NaT`` give NULL.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_date_strict(text: Column, what: str = "date") -> Column:
    """Strict parse: NULL stays NULL, anything that is not a valid date fails the job."""
    parsed = valid_date(text)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)).cast("date"))
            .otherwise(parsed))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)
