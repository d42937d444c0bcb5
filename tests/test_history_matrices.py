import numpy as np
import pytest

from tablecraft.operators.matrix import ShapeError, from_cells, reshape, transpose_cells
from tablecraft.plans import history as H
from tablecraft.plans import matrices as M
from tests.oracle import assert_same, duckdb_views

CASES = [
    (H.listings_as_of_version, H.LISTINGS_AS_OF_VERSION_SQL),
    (H.listings_as_of_time, H.LISTINGS_AS_OF_TIME_SQL),
    (H.listings_change_feed, H.LISTINGS_CHANGE_FEED_SQL),
    (M.matrix_slice, M.MATRIX_SLICE_SQL),
    (M.matrix_scalar_math, M.MATRIX_SCALAR_MATH_SQL),
    (M.matrix_transpose, M.MATRIX_TRANSPOSE_SQL),
    (M.matrix_reshape, M.MATRIX_RESHAPE_SQL),
    (M.matrix_split, M.MATRIX_SPLIT_SQL),
    (M.matrix_stats, M.MATRIX_STATS_SQL),
    (M.matrix_axis_sums, M.MATRIX_AXIS_SUMS_SQL),
    (M.matrix_text_roundtrip, M.MATRIX_TEXT_ROUNDTRIP_SQL),
    (M.matrix_npy_roundtrip, M.MATRIX_NPY_ROUNDTRIP_SQL),
    (M.matrix_concat_rows, M.MATRIX_CONCAT_ROWS_SQL),
    (M.matrix_concat_columns, M.MATRIX_CONCAT_COLUMNS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duckdb_views(data_dir), sql)


def _frame(spark, arr):
    return spark.createDataFrame([(i, [int(x) for x in row]) for i, row in enumerate(arr)],
                                 "row_id bigint, vals array<int>")


def _array(df):
    rows = sorted(df.collect())
    return np.array([r.vals for r in rows])


def test_transpose_twice_is_identity(spark):
    arr = np.arange(21).reshape(7, 3)
    m = _frame(spark, arr)
    back = from_cells(transpose_cells(from_cells(transpose_cells(m))))
    assert (_array(back) == arr).all()
    assert (_array(from_cells(transpose_cells(m))) == arr.T).all()


def test_reshape_matches_numpy_and_rejects_bad_shape(spark):
    arr = np.arange(24).reshape(6, 4)
    assert (_array(reshape(_frame(spark, arr), 8)) == arr.reshape(3, 8)).all()
    with pytest.raises(ShapeError):
        reshape(_frame(spark, arr), 5)


def test_split_sizes(spark):
    from tablecraft.operators.matrix import split_parts
    parts = split_parts(_frame(spark, np.zeros((7, 2))), 3).groupBy("part").count().orderBy("part").collect()
    assert [r["count"] for r in parts] == [3, 2, 2]


def test_npy_shards_with_gaps(spark, tmp_path):
    from tablecraft.operators.matrix import read_npy_shards, write_npy_shards
    rows = [(i, [i, i + 1]) for i in list(range(0, 5)) + list(range(9, 20))]
    m = spark.createDataFrame(rows, "row_id bigint, vals array<int>")
    shards = write_npy_shards(m, str(tmp_path / "s"), rows_per_shard=8).collect()
    assert sum(s.rows for s in shards) == len(rows)
    back = sorted((r.row_id, list(r.vals)) for r in read_npy_shards(spark, str(tmp_path / "s")).collect())
    assert back == sorted(rows)
    arr = np.load(sorted(s.shard for s in shards)[0], allow_pickle=False)
    assert arr.dtype == np.int32
