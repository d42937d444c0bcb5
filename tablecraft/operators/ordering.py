"""Row order: positions, slices and top-k.

A window without a partition runs in one task, so positions over a whole table are
built the distributed way: range-partition and sort, cut the lineage with a reliable
checkpoint so both passes see the same partitions, count rows per partition (one small
row per partition), and add each partition's offset to the row's index inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import shared_dir


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   start: int = 0) -> DataFrame:
    """Number every row in ``order`` from ``start``, without a single-task window."""
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid, idx = "__tc_pid", "__tc_idx"
    tagged = ordered.select("*", F.spark_partition_id().alias(pid),
                            F.monotonically_increasing_id().alias(idx))
    counts = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("__tc_n"))
    w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("__tc_n").over(w), F.lit(0)).alias("__tc_off"))
    # One row per partition: a proven bound, so broadcasting it is safe.
    numbered = tagged.join(F.broadcast(offsets), pid)
    local = F.col(idx) - F.shiftleft(F.col(pid).cast("long"), 33)
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("__tc_off") + local + F.lit(start)).cast("bigint").alias(name),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position",
          start: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order`` with positions; a bounded sort per task."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(name, (F.row_number().over(w) - 1 + start).cast("bigint"))


def previous_values(df: DataFrame, key: str, order: Sequence[str], block: Column,
                    values: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add, per row, the ``values`` of the row before it among rows of the same ``key`` in
    ``order`` (ascending, NULL first), plus ``has_previous``.

    ``block`` maps each row to a block number that never decreases along ``order`` (for
    example an id or a time divided by a block size). Inside a block the previous row comes
    from ``lag``; the first row of a block takes the last row of the key's previous block. So
    one key with a huge number of rows is spread over its blocks instead of one task. Only
    blocks that another one follows hand on their last row, which goes straight to that block.
    Rows without a key or block are left out.
    """
    blk, following, prev, first = "__tc_blk", "__tc_next", "__tc_prev", "__tc_first"
    data = df.withColumn(blk, block.cast("bigint")).where(F.col(key).isNotNull() & F.col(blk).isNotNull())
    followed = data.select(key, blk).distinct().withColumn(following, F.lead(blk).over(Window.partitionBy(key).orderBy(blk))) \
        .where(F.col(following).isNotNull())
    carried = data.join(followed, [key, blk]).groupBy(key, F.col(following).alias(blk)) \
        .agg(F.max(F.struct(*dict.fromkeys([*order, *values]))).alias(prev))
    inside = Window.partitionBy(key, blk).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    lagged = data.select("*", *[F.lag(v).over(inside).alias(f"{prefix}{v}") for v in values],
                         (F.row_number().over(inside) == 1).alias(first))
    return lagged.join(carried, [key, blk], "left").select(
        *df.columns,
        *[F.when(F.col(first), F.col(prev)[v]).otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}") for v in values],
        (~F.col(first) | F.col(prev).isNotNull()).alias("has_previous"))
