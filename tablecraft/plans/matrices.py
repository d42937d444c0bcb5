"""Matrix jobs over ``matrix_rows``: slices, scalar math, transpose, reshape, split,
statistics, axis sums, concatenation, and text and ``.npy`` round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.matrix import (
    add_scalar, axis_sums, block, cell_stats, concat_columns, concat_rows, element, multiply_scalar,
    read_npy_shards, read_text, reshape, rows_of, split_parts, transpose_cells, write_npy_shards,
    write_text,
)
from tablecraft.session import run_dir
from tablecraft.sources.tables import read_table


def _m(spark, data_dir, mid):
    return rows_of(read_table(spark, data_dir, "matrix_rows"), mid)


def matrix_slice(spark: SparkSession, data_dir: str, matrix_id: str = "a") -> DataFrame:
    """Element [2][5] and the top-left 2 x 2 block of a matrix."""
    m = _m(spark, data_dir, matrix_id)
    return element(m, 2, 5).select(F.lit("element").alias("kind"), "row_id", "vals") \
        .unionByName(block(m, 2, 2).select(F.lit("block").alias("kind"), "row_id", "vals"))


MATRIX_SLICE_SQL = """
SELECT 'element' AS kind, row_id, [vals[6]] AS vals FROM matrix_rows WHERE matrix_id = 'a' AND row_id = 2
UNION ALL
SELECT 'block', row_id, vals[1:2] FROM matrix_rows WHERE matrix_id = 'a' AND row_id < 2
"""


def matrix_scalar_math(spark: SparkSession, data_dir: str, matrix_id: str = "a") -> DataFrame:
    """Every element plus 5 and times 2."""
    m = _m(spark, data_dir, matrix_id)
    return m.select("row_id", add_scalar(F.col("vals"), 5).alias("plus_5"),
                    multiply_scalar(F.col("vals"), 2).alias("times_2"))


MATRIX_SCALAR_MATH_SQL = """
SELECT row_id, list_transform(vals, lambda x: x + 5) AS plus_5, list_transform(vals, lambda x: x * 2) AS times_2
FROM matrix_rows WHERE matrix_id = 'a'
"""


def matrix_transpose(spark: SparkSession, data_dir: str, matrix_id: str = "c") -> DataFrame:
    """The transpose as cells ``(i, j, v)``."""
    return transpose_cells(_m(spark, data_dir, matrix_id))


MATRIX_TRANSPOSE_SQL = """
SELECT CAST(j - 1 AS BIGINT) AS i, row_id AS j, vals[j] AS v
FROM (SELECT row_id, vals, unnest(range(1, len(vals) + 1)) AS j FROM matrix_rows WHERE matrix_id = 'c')
"""


def matrix_reshape(spark: SparkSession, data_dir: str, matrix_id: str = "c", width: int = 16) -> DataFrame:
    """Row-major reshape to rows of ``width``; fails when the sizes do not match."""
    return reshape(_m(spark, data_dir, matrix_id), width)


MATRIX_RESHAPE_SQL = """
WITH c AS (SELECT row_id * 8 + j - 1 AS k, vals[j] AS v
           FROM (SELECT row_id, vals, unnest(range(1, len(vals) + 1)) AS j FROM matrix_rows WHERE matrix_id = 'c'))
SELECT CAST(k // 16 AS BIGINT) AS row_id, list(v ORDER BY k) AS vals FROM c GROUP BY k // 16
"""


def matrix_split(spark: SparkSession, data_dir: str, matrix_id: str = "a", parts: int = 3) -> DataFrame:
    """Each row's part when the matrix is split into ``parts`` consecutive parts."""
    return split_parts(_m(spark, data_dir, matrix_id), parts)


MATRIX_SPLIT_SQL = """
WITH p AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
           FROM matrix_rows WHERE matrix_id = 'a')
SELECT row_id, CAST(CASE WHEN pos < (n % 3) * (n // 3 + 1) THEN pos // (n // 3 + 1)
  ELSE (n % 3) + (pos - (n % 3) * (n // 3 + 1)) // (n // 3) END AS INT) AS part FROM p
"""


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell count, sum, mean, median and population deviation of each matrix."""
    return cell_stats(read_table(spark, data_dir, "matrix_rows"))


MATRIX_STATS_SQL = """
SELECT matrix_id, count(v) AS cells, CAST(sum(v) AS BIGINT) AS cell_sum, avg(v) AS cell_mean,
       median(v) AS cell_median, stddev_pop(v) AS cell_std
FROM (SELECT matrix_id, unnest(vals) AS v FROM matrix_rows) GROUP BY matrix_id
"""


def matrix_axis_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row sums and column sums of every matrix."""
    return axis_sums(read_table(spark, data_dir, "matrix_rows"))


MATRIX_AXIS_SUMS_SQL = """
SELECT matrix_id, 1 AS axis, row_id AS index, CAST(list_sum(vals) AS BIGINT) AS total FROM matrix_rows
UNION ALL
SELECT matrix_id, 0, CAST(j - 1 AS BIGINT), CAST(sum(vals[j]) AS BIGINT) FROM
  (SELECT matrix_id, vals, unnest(range(1, len(vals) + 1)) AS j FROM matrix_rows) GROUP BY matrix_id, j
"""


def matrix_text_roundtrip(spark: SparkSession, data_dir: str, matrix_id: str = "b") -> DataFrame:
    """Write a matrix as space-separated integer text, then read it back."""
    path = f"{run_dir(spark, 'matrix_text_roundtrip')}/text"
    write_text(_m(spark, data_dir, matrix_id), path)
    return read_text(spark, path)


MATRIX_TEXT_ROUNDTRIP_SQL = "SELECT row_id, vals FROM matrix_rows WHERE matrix_id = 'b'"


def matrix_npy_roundtrip(spark: SparkSession, data_dir: str, matrix_id: str = "b") -> DataFrame:
    """Export a matrix as ``.npy`` shards, then ingest them again."""
    path = f"{run_dir(spark, 'matrix_npy_roundtrip')}/shards"
    write_npy_shards(_m(spark, data_dir, matrix_id), path)
    return read_npy_shards(spark, path)


MATRIX_NPY_ROUNDTRIP_SQL = MATRIX_TEXT_ROUNDTRIP_SQL


def matrix_concat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix b stacked under matrix a."""
    return concat_rows(_m(spark, data_dir, "a"), _m(spark, data_dir, "b"))


MATRIX_CONCAT_ROWS_SQL = """
SELECT row_id, vals FROM matrix_rows WHERE matrix_id = 'a'
UNION ALL
SELECT row_id + (SELECT count(*) FROM matrix_rows WHERE matrix_id = 'a'), vals FROM matrix_rows WHERE matrix_id = 'b'
"""


def matrix_concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix b beside matrix a."""
    return concat_columns(_m(spark, data_dir, "a"), _m(spark, data_dir, "b"))


MATRIX_CONCAT_COLUMNS_SQL = """
SELECT a.row_id, list_concat(a.vals, b.vals) AS vals FROM matrix_rows a JOIN matrix_rows b ON a.row_id = b.row_id
WHERE a.matrix_id = 'a' AND b.matrix_id = 'b'
"""
