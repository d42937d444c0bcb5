"""Monthly series, month-of-year and seasonal means, and rolling means.

Calendars are built from month starts with ``sequence`` between the smallest and largest
month: a handful of rows, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.bands import season_of_month


def month_calendar(months: DataFrame, col: str = "month_start") -> DataFrame:
    """Every month start from the smallest to the largest in ``months``, gaps included."""
    bounds = months.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(col))


def monthly_resample(df: DataFrame, date: Column, sum_col: str, mean_col: str) -> DataFrame:
    """Per calendar month of ``date``: sum of ``sum_col`` (0 when empty) and mean of
    ``mean_col`` (NULL when empty); every month between the first and last is present."""
    data = df.select(F.trunc(date, "month").alias("month_start"), sum_col, mean_col) \
        .filter(F.col("month_start").isNotNull())
    per_month = data.groupBy("month_start").agg(
        F.sum(sum_col).alias("__sum"), F.avg(mean_col).alias("__mean"))
    calendar = month_calendar(per_month)
    return calendar.join(per_month, "month_start", "left").select(
        F.last_day("month_start").alias("month_end"),
        F.coalesce(F.col("__sum"), F.lit(0)).cast("bigint").alias(f"{sum_col}_sum"),
        F.col("__mean").cast("double").alias(f"{mean_col}_mean"),
    )


def month_of_year_means(df: DataFrame, date: Column, values: dict[str, str]) -> DataFrame:
    """Mean of each value per month number 1..12 present; ``values`` maps column -> name."""
    data = df.filter(date.isNotNull()).withColumn("month", F.month(date).cast("int"))
    return data.groupBy("month").agg(*[F.avg(c).cast("double").alias(n) for c, n in values.items()])


def seasonal_means(df: DataFrame, date: Column, values: dict[str, str]) -> DataFrame:
    """Mean of each value per season present."""
    data = df.filter(date.isNotNull()).withColumn("season", season_of_month(F.month(date)))
    return data.groupBy("season").agg(*[F.avg(c).cast("double").alias(n) for c, n in values.items()])


def rolling_group_means(df: DataFrame, group: str, date: Column, value: str,
                        window: int = 3) -> DataFrame:
    """Moving mean of monthly means per group over the months observed in any group.

    The axis is the sorted set of observed months (not the calendar). ``rolling_mean`` is
    the mean of ``monthly_mean`` at an axis month and the ``window - 1`` before it, only
    when all are present. The grid is groups x observed months, both small after the
    monthly aggregate, so the window per group is cheap.
    """
    data = df.filter(F.col(group).isNotNull() & date.isNotNull()) \
        .select(group, F.trunc(date, "month").alias("month_start"), value)
    monthly = data.groupBy(group, "month_start").agg(F.avg(value).alias("monthly_mean"))
    # The axis is one sorted array of observed months (bounded by the calendar span, not
    # by the data); each group explodes it into its own rows.
    axis = monthly.agg(F.array_sort(F.collect_set("month_start"))).scalar()
    groups = monthly.select(group).distinct()
    grid = groups.select(group, F.explode(axis).alias("month_start")) \
        .join(monthly, [group, "month_start"], "left")
    w = Window.partitionBy(group).orderBy("month_start").rowsBetween(-(window - 1), 0)
    full = F.count("monthly_mean").over(w) == window
    return grid.select(
        group, "month_start", F.col("monthly_mean").cast("double").alias("monthly_mean"),
        F.when(full, F.avg("monthly_mean").over(w)).cast("double").alias("rolling_mean"),
    )
