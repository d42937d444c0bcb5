"""Distributed integer matrices in row form ``(row_id, vals ARRAY<INT>)``.

Element-wise work stays inside each row (``transform``, ``aggregate``); anything that
crosses rows goes through cells ``(i, j, v)`` and a shuffle on the target index, with
groups bounded by the target row width. Whole-matrix statistics are partial aggregates.
"""

from __future__ import annotations

import io
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.session import ship_to_executors


class ShapeError(ValueError):
    """The requested reshape or concatenation does not fit the matrix shape."""


def rows_of(matrices: DataFrame, matrix_id: str) -> DataFrame:
    return matrices.filter(F.col("matrix_id") == F.lit(matrix_id)).select("row_id", "vals")


def element(m: DataFrame, row: int, col: int) -> DataFrame:
    """One element as a one-element row, or nothing when the row is absent."""
    return m.filter(F.col("row_id") == F.lit(row)).select(
        "row_id", F.array(F.get(F.col("vals"), col)).alias("vals"))


def block(m: DataFrame, rows: int, cols: int) -> DataFrame:
    """The top-left ``rows`` x ``cols`` block."""
    return m.filter(F.col("row_id") < F.lit(rows)).select("row_id", F.slice("vals", 1, cols).alias("vals"))


def add_scalar(vals, k):
    return F.transform(vals, lambda x: x + F.lit(k))


def multiply_scalar(vals, k):
    return F.transform(vals, lambda x: x * F.lit(k))


def cells(m: DataFrame) -> DataFrame:
    """``(i, j, v)`` with ``i`` the row and ``j`` the column."""
    return m.select(F.col("row_id").alias("i"), F.posexplode("vals").alias("j", "v")) \
        .select("i", F.col("j").cast("bigint").alias("j"), "v")


def transpose_cells(m: DataFrame) -> DataFrame:
    """Cells of the transpose: ``T[i][j] = m[j][i]``."""
    c = cells(m)
    return c.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def from_cells(c: DataFrame) -> DataFrame:
    """Pack cells back into rows; each group holds one row's width of cells."""
    return c.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("__c")) \
        .select(F.col("i").alias("row_id"), F.transform("__c", lambda s: s["v"]).alias("vals"))


def shape(m: DataFrame) -> tuple[int, int, int]:
    """(rows, smallest width, largest width) in one aggregate."""
    r = m.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("vals")).alias("lo"),
              F.max(F.size("vals")).alias("hi")).collect()[0]
    return r.n, (r.lo or 0), (r.hi or 0)


def _div(number: Column, by: int) -> Column:
    """Whole-number division without a detour through doubles."""
    return F.call_function("div", number, F.lit(by))


def reshape(m: DataFrame, new_width: int) -> DataFrame:
    """Row-major reshape to rows of ``new_width``; fails when the sizes do not match."""
    n, lo, hi = shape(m)
    if lo != hi:
        raise ShapeError("rows of unequal width cannot be reshaped")
    if (n * hi) % new_width:
        raise ShapeError(f"{n} x {hi} elements do not fill rows of {new_width}")
    k = F.col("i") * F.lit(hi) + F.col("j")
    moved = cells(m).select(_div(k, new_width).alias("i"),
                            (k % new_width).cast("bigint").alias("j"), "v")
    return from_cells(moved)


def split_parts(m: DataFrame, parts: int) -> DataFrame:
    """Assign each row to one of ``parts`` consecutive parts; the first ``n mod parts`` parts
    take one extra row. Rows are numbered densely from 0, so a row's id gives its part."""
    n = m.count()
    base, extra = divmod(n, parts)
    longer = extra * (base + 1)  # rows in the parts that take an extra one
    row = F.col("row_id")
    part = F.when(row < longer, _div(row, base + 1)).otherwise(extra + _div(row - longer, max(1, base)))
    return m.select("row_id", part.cast("int").alias("part"))


def cell_stats(matrices: DataFrame) -> DataFrame:
    """Per matrix over all cells: count, sum, mean, median and population deviation."""
    c = matrices.select("matrix_id", F.explode("vals").alias("v"))
    return c.groupBy("matrix_id").agg(
        F.count("v").alias("cells"), F.sum("v").cast("bigint").alias("cell_sum"),
        F.avg("v").cast("double").alias("cell_mean"), F.median("v").cast("double").alias("cell_median"),
        F.stddev_pop("v").cast("double").alias("cell_std"))


def axis_sums(matrices: DataFrame) -> DataFrame:
    """Row sums (axis 1, per row) and column sums (axis 0, per column) of every matrix."""
    rows = matrices.select("matrix_id", F.lit(1).alias("axis"), F.col("row_id").alias("index"),
                           F.aggregate("vals", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("total"))
    cols = matrices.select("matrix_id", F.posexplode("vals").alias("index", "v")) \
        .groupBy("matrix_id", "index").agg(F.sum("v").cast("bigint").alias("total")) \
        .select("matrix_id", F.lit(0).alias("axis"), F.col("index").cast("bigint"), "total")
    return rows.unionByName(cols).select("matrix_id", F.col("axis").cast("int"), "index", "total")


def concat_rows(top: DataFrame, bottom: DataFrame) -> DataFrame:
    """Stack ``bottom`` under ``top``: its row ids shift by the row count of ``top``."""
    n = top.agg(F.count(F.lit(1))).scalar()
    return top.unionByName(bottom.select((F.col("row_id") + n).alias("row_id"), "vals"))


def concat_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put ``right`` beside ``left``, row by row; fails when the row counts differ."""
    nl = left.count()
    nr = right.count()
    if nl != nr:
        raise ShapeError(f"row counts differ: {nl} and {nr}")
    return left.alias("l").join(right.alias("r"), "row_id") \
        .select("row_id", F.concat(F.col("l.vals"), F.col("r.vals")).alias("vals"))


def write_text(m: DataFrame, path: str, sep: str = " ") -> None:
    """One line per row: the row id, then the elements, separated by ``sep``; no header."""
    line = F.concat_ws(sep, F.col("row_id").cast("string"), F.array_join(F.col("vals").cast("array<string>"), sep))
    m.select(line.alias("value")).write.mode("overwrite").text(path)


def read_text(spark, path: str, sep: str = " ") -> DataFrame:
    parts = F.split(F.col("value"), sep)
    return spark.read.text(path).filter(F.length("value") > 0).select(
        parts[0].cast("bigint").alias("row_id"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.cast("int")).alias("vals"))


def _filesystem(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path.replace("file:", "", 1))


def write_npy_shards(m: DataFrame, path: str, rows_per_shard: int = 65_536) -> DataFrame:
    """Write ``m`` as ``.npy`` shards of consecutive rows (int32, no pickling) named by
    their first row id; returns one row per shard written.

    Rows are grouped into blocks of ``rows_per_shard`` row ids, so each group holds at
    most one shard's rows; a block with gaps in its ids is cut into runs of consecutive
    ids so every shard's row ids are its name plus the array index.
    """
    ship_to_executors(m.sparkSession)
    target = path

    def write_block(pdf: pd.DataFrame) -> pd.DataFrame:
        filesystem, folder = _filesystem(target)
        filesystem.create_dir(folder, recursive=True)
        pdf = pdf.sort_values("row_id")
        ids = pdf["row_id"].to_numpy()
        breaks = np.flatnonzero(np.diff(ids) != 1) + 1
        out = []
        for run in np.split(np.arange(len(ids)), breaks):
            if len(run) == 0:
                continue
            arr = np.stack([np.asarray(v, dtype=np.int32) for v in pdf["vals"].iloc[run]])
            buf = io.BytesIO()
            np.save(buf, arr, allow_pickle=False)
            first = int(ids[run[0]])
            name = f"{folder}/{first:020d}.npy"
            with filesystem.open_output_stream(name) as f:
                f.write(buf.getvalue())
            out.append((name, first, len(run)))
        return pd.DataFrame(out, columns=["shard", "first_row", "rows"])

    blocks = m.withColumn("__blk", F.floor(F.col("row_id") / rows_per_shard))
    written = blocks.groupBy("__blk").applyInPandas(
        lambda pdf: write_block(pdf.drop(columns="__blk")), "shard string, first_row bigint, rows bigint")
    # Run the writes once; a retried task rewrites the same shard names, so a lost
    # executor leaves no partial or duplicate shard behind.
    return written.checkpoint(eager=True)


def read_npy_shards(spark, path: str) -> DataFrame:
    """Read ``.npy`` shards written by ``write_npy_shards`` back into rows."""
    ship_to_executors(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.npy").load(path) \
        .select("path", "content")

    def parse(batches):
        for pdf in batches:
            ids, vals = [], []
            for p, content in zip(pdf["path"], pdf["content"]):
                arr = np.load(io.BytesIO(content), allow_pickle=False)
                first = int(os.path.basename(p)[: -len(".npy")])
                ids.extend(range(first, first + arr.shape[0]))
                vals.extend(row.tolist() for row in arr)
            yield pd.DataFrame({"row_id": pd.Series(ids, dtype="int64"), "vals": vals})

    return files.mapInPandas(parse, "row_id bigint, vals array<int>")
