from collections import defaultdict

import numpy as np
import pytest

from tablecraft.llm import neighbours
from tablecraft.llm.neighbours import Blocks, nearest_neighbours, rotate
from tablecraft.llm.queries import vector_neighbours


def brute_force(ids, table, query_id, k):
    apart = np.sqrt(((table - table[list(ids).index(query_id)]) ** 2).sum(axis=1))
    apart[ids == query_id] = np.inf
    order = np.lexsort((ids, apart))[:min(k, len(ids) - 1)]
    return list(zip(ids[order].tolist(), apart[order].tolist()))


def by_query(rows, id_col="vec_id"):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found[row.query_id].append((row[id_col], row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_recall_and_scores(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = by_query(vector_neighbours(spark, f"{data_root}/sf0.1").collect())
    assert set(found) == {i for i in ids.tolist() if i % 100 == 0}
    hits = []
    for query_id, rows in found.items():
        apart = dict(brute_force(ids, vectors, query_id, len(ids)))
        assert len(rows) == 10 and all(apart[i] == score for i, score in rows)
        hits.append(len({i for i, _ in rows} & set(list(apart)[:10])))
    assert np.mean(hits) >= 9


def test_a_large_group_of_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    vectors = [[1.0, 2.0, 3.0]] * 300 + rng.normal(size=(300, 3)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)
    found = by_query(nearest_neighbours(table, table.where("vec_id in (5, 400)"), 7).collect())
    assert [i for i, _ in found[5]] == [0, 1, 2, 3, 4, 6, 7]
    assert len(found[400]) == 7


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [-1e200, 1e200]), (2, [3.0, 5.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [float("inf"), 1.0]), (8, [None, 1.0]), (9, [1.0, 2.0, 3.0]), (None, [3.0, 4.0]), (0, [3.0, 4.0]), (10, [1e-200, 0.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, score int")
    found = by_query(nearest_neighbours(table, table, 10).collect())
    assert {q: [i for i, _ in near] for q, near in found.items()} == {
        0: [1, 2, 10], 1: [0, 2, 10], 2: [0, 1, 10], 10: [0, 1, 2]}
    assert nearest_neighbours(table.where("false"), table, 3).count() == 0
    assert nearest_neighbours(table, table.where("false"), 3).count() == 0
    assert nearest_neighbours(table.where("vec_id = 1"), table.where("vec_id = 1"), 3).count() == 0


def test_rotations_keep_lengths_and_angles():
    vectors = np.random.default_rng(0).normal(size=(20, 16))
    assert rotate(vectors, 3) @ rotate(vectors, 3).T == pytest.approx(vectors @ vectors.T)


def test_blocks_hold_every_code_once():
    sizes = {(t, c): 1 + (c * 37) % 50 for t in (0, 1) for c in range(0, 4000, 3)} | {(0, 30): 50_000}
    blocks = Blocks(sizes, 4000)
    whole = [set(blocks.of_query(t, np.ones(4000), 0.5).tolist()) for t in (0, 1)]
    assert whole[0].isdisjoint(whole[1]) and whole[0] | whole[1] == set(range(len(whole[0] | whole[1])))
    assert len(blocks.of_query(0, np.arange(4000) == 30, 0.5)) == 7
    assert set(blocks.of_rows(0, np.full(100, 30), np.arange(100))) == set(blocks.of_query(0, np.arange(4000) == 30, 0.5))
