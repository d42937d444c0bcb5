"""Exact search for the largest inner products.

Vectors are grouped by length into blocks. For a query with a known k-th best score, a
block's greatest length gives the cosine that a vector in it must reach to matter. A cosine
above one rules the block out. A high one confines the candidates' strongest coordinates to
narrow ranges (coordinate pruning); with a low one only vectors that are too short are left
out (length pruning). The products of what remains are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import ship_to_executors, stored

BLOCK_ROWS = 4096
QUERY_ROWS = 2048
# From this cosine on, ranges of single coordinates are narrow enough to prune by.
COORDINATE_COSINE = 0.7
COORDINATES = 3
SLACK = 1e-9


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point only where it cannot round."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if bound < 2**53:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    if bound < 2**63:
        return queries @ rows.T
    return (queries.astype(object) @ rows.astype(object).T).astype(np.int64)  # fails if a score is no long


def reachable(query: np.ndarray, cosine: float, units: np.ndarray) -> np.ndarray:
    """Rows whose strongest coordinates allow that cosine with the query."""
    fits = np.ones(len(units), bool)
    for f in np.argsort(-np.abs(query))[:COORDINATES]:
        centre, width = cosine * query[f], np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - query[f]**2))
        low = -1.0 if -query[f] > cosine else centre - width
        high = 1.0 if query[f] > cosine else centre + width
        fits &= (units[:, f] >= low - SLACK) & (units[:, f] <= high + SLACK)
    return np.flatnonzero(fits)


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 least: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of up to ``k`` best rows for each query that can reach ``least``."""
    lengths, query_lengths = (np.sqrt((x.astype(float) ** 2).sum(1)) for x in (rows, queries))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.nan_to_num(least / (query_lengths * lengths.max()), nan=-np.inf)
        units = np.nan_to_num(rows / lengths[:, None])
    out = []

    def keep(q: int, at: np.ndarray, scores: np.ndarray) -> None:
        good = (ids[at] != query_ids[q]) & (scores >= least[q])
        at, scores = at[good], scores[good]
        if len(at) > k:
            good = scores >= np.partition(scores, -k)[-k]
            at, scores = at[good], scores[good]
        best = np.lexsort((ids[at], -scores))[:k]
        out.extend((int(query_ids[q]), int(ids[at[i]]), int(scores[i])) for i in best)

    by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1 + SLACK)
    for q in np.flatnonzero(by_coordinate):
        at = reachable(queries[q] / query_lengths[q], min(1.0, cosine[q]), units)
        if len(at):
            keep(q, at, products(queries[q:q + 1], rows[at])[0])
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    for part in np.array_split(by_length, -(-len(by_length) // 256) or 1):
        if not len(part):
            continue
        shortest = np.where(least[part] > 0, least[part] / np.maximum(query_lengths[part], SLACK), 0).min()
        at = np.flatnonzero(lengths >= shortest * (1 - SLACK))
        for q, scores in zip(part, products(queries[part], rows[at])):
            keep(q, at, scores)
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both inputs have a long ``id_col`` and an array of longs of one common length. Returns
    query_id, rank (from 1), ``id_col`` and score; ties go to the smaller identifier and a
    query never finds a row with its own identifier. Null vectors and vectors holding null
    take no part. Of rows that repeat an identifier the smallest vector counts.

    Queries meet vectors in blocks of bounded size. A first pass over the longest vectors
    finds a score that each query's k-th best reaches at least.
    """
    ship_to_executors(vectors.sparkSession)
    usable = lambda df: (df.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull()))
                         .groupBy(id_col).agg(F.min(vector_col).alias("vector")).withColumnRenamed(id_col, "id"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = stored(usable(vectors).withColumn("band", F.floor(F.log2(squares + 1) * 32).cast("long")), "vector_search")
    asked = stored(usable(queries), "vector_search")
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    # Blocks are numbered from the longest band down. A band with many vectors, however equal
    # they are, is cut into several blocks. Lengths are banded by logarithm, so the bands are few.
    cuts, blocks = [], 0
    for band, size in sorted(map(tuple, rows.groupBy("band").count().collect()), reverse=True):
        cuts.append((band, blocks, -(-size // BLOCK_ROWS)))
        blocks += cuts[-1][2]
    numbers = vectors.sparkSession.createDataFrame(cuts, "band long, base int, cuts int")
    placed = (rows.join(F.broadcast(numbers), "band")
              .withColumn("block", (F.col("base") + F.pmod(F.xxhash64("id"), "cuts")).cast("int")))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = search_block(left["id"].to_numpy(), np.stack(left["vector"]), right["id"].to_numpy(),
                                 np.stack(right["vector"]), right["least"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")

    def run(places: DataFrame, questions: DataFrame, last_block: int) -> DataFrame:
        left = places.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        right = questions.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last_block))))
        return (left.select("block", "part", "id", "vector").groupBy("block", "part")
                .cogroup(right.select("block", "part", "id", "vector", "least").groupBy("block", "part"))
                .applyInPandas(search, "query_id long, id long, score long"))

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    first = run(placed.where("block = 0"), asked.withColumn("least", F.lit(-np.inf)), 0)
    least = (first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
             .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")))
    known = asked.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(-np.inf)))
    best = (run(placed, stored(known, "vector_search"), max(0, blocks - 1))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
