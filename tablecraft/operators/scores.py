"""Scores from 1 to 5 by how many rows have a worse figure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.maintenance import running_total
from tablecraft.operators.ordering import with_positions


def rows_below(df: DataFrame, column: str, name: str = "rows_below") -> DataFrame:
    """Each distinct value of ``column`` and the number of rows with a smaller one.

    Rows are counted per value first, so a value that most rows share is one row when the
    values are sorted, and no window spans the whole table.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    placed = with_positions(counts, [F.col(column)], "__place").withColumn("__all", F.lit(0))
    return running_total(placed, "__all", "__place", "__n").select(column, (F.col("running_total") - F.col("__n")).alias(name))


def add_scores(df: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Add a score for each ``{column: score name}``; larger values score higher.

    A score is 1 plus the whole part of five times the share of rows with a smaller value,
    so equal values get equal scores. The columns hold no NULL. ``df`` is read several
    times and should be stored.
    """
    rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    for column, name in scores.items():
        df = df.join(rows_below(df.select(column), column, name), column) \
            .withColumn(name, (F.lit(1) + F.floor(F.col(name) * 5 / rows)).cast("int"))
    return df
