import numpy as np
from pyspark.sql import functions as F

from tablecraft.llm import vector_search
from tablecraft.llm.queries import nearest_vectors
from tablecraft.llm.vector_search import reachable, top_products


def expected(rows, queries, k):
    out = set()
    for q, vector in queries.items():
        scores = sorted((-int(np.dot(vector, v)), i) for i, v in rows.items() if i != q)[:k]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    return out


def test_whole_table(spark, sf01):
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int)
            for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()}
    found = {tuple(r) for r in nearest_vectors(spark, sf01).collect()}
    assert found == expected(rows, {i: v for i, v in rows.items() if i % 50 == 0}, 5)


def test_odd_rows_ties_and_blocks(spark, monkeypatch):
    """Very different lengths, equal vectors, near copies, a zero vector, nulls and repeats."""
    rng = np.random.default_rng(2)
    rows = {i: (rng.normal(size=8) * 10 ** rng.integers(1, 5)).astype(int) for i in range(300)}
    rows |= {i: rows[i - 290] for i in range(300, 320)} | {400 + i: np.full(8, 900) for i in range(60)} | {500: np.zeros(8, int)}
    rows |= {600 + i: rows[i] + rng.integers(-1, 2, 8) for i in range(40)}
    data = [(i, v.tolist()) for i, v in rows.items()] + [(5, rows[5].tolist()), (900, None), (901, [None] * 8)]
    docs = spark.createDataFrame(data, "vec_id long, vector array<long>")
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 32)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 16)
    queries = docs.where(F.col("vec_id") % 7 == 0)
    found = {tuple(r) for r in top_products(docs, queries, 3).collect()}
    assert found == expected(rows, {i: v for i, v in rows.items() if i % 7 == 0}, 3)
    assert top_products(docs.where("false"), queries, 3).count() == 0
    assert top_products(docs, queries.where("false"), 3).count() == 0


def test_coordinate_ranges_keep_every_match():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(4000, 4))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    for query in rows[:50]:
        for cosine in (0.7, 0.9, 0.99):
            assert set(np.flatnonzero(rows @ query >= cosine)) <= set(reachable(query, cosine, rows))
