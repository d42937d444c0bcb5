"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector, turned by a fast pseudo-random rotation (sign flips and Hadamard
transforms), is hashed to the signed axis that it points along most. Two rotations make the
code of a table, and there are two tables. For a query, a code's score is the sum of the
query's coordinates along its two axes: near vectors tend to have codes of high score, so
every table is probed at all codes from a least score on.

That score is not a constant. It is read off a sample of queries that are first compared with
every vector, such that ``recall`` of their true neighbours have a probed code. Vectors of
close codes share a block, and a query goes only to blocks that hold a probed code, where
the vectors with such codes are compared with it in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import map_batches, shared, slices
from tablecraft.session import ship_to_executors, stored

TABLES = 2
BLOCK_ROWS = 8192
# Queries compared with every vector to choose the least score of a probe.
SAMPLE_QUERIES = 200


def rotate(units: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation; the number of columns is a power of two."""
    size = units.shape[1]
    flips = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for flip in flips:
        units, half = units * flip, 1
        while half < size:
            pairs = units.reshape(-1, size // (2 * half), 2, half)
            units = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(-1, size)
            half *= 2
        units = units / np.sqrt(size)
    return units


def axis_scores(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, its coordinate along every signed axis of the table's two rotations."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    # Divided by the largest component first, so that no square overflows or vanishes.
    units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    units = units / np.sqrt((units**2).sum(axis=1, keepdims=True))
    units = np.pad(units, ((0, 0), (0, size - vectors.shape[1])))
    first, second = (rotate(units, 2 * table + part) for part in range(2))
    return np.c_[first, -first], np.c_[second, -second]


def codes(vectors: np.ndarray, table: int) -> np.ndarray:
    first, second = axis_scores(vectors, table)
    return first.argmax(axis=1) * second.shape[1] + second.argmax(axis=1)


def distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - query) ** 2).sum(axis=1))


def nearest(found: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest distances, ties to the smaller identifier."""
    at = np.arange(len(found))
    if len(found) > k:
        at = np.flatnonzero(found <= np.partition(found, k - 1)[k - 1])
    return at[np.lexsort((ids[at], found[at]))][:k]


def _matrix(column: pa.Array | pd.Series, kind: str) -> np.ndarray:
    """Packed vectors as rows of doubles."""
    packed = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(float)


def _packed(df: DataFrame, id_col: str, vector_col: str, kind: str, size: int) -> DataFrame:
    """(id, vector) of the usable rows, with the vector's components packed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes()
            width = len(values) // max(1, batch.num_rows)
            rows = pa.array([values[i * width:(i + 1) * width] for i in range(batch.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["id", "vector"])

    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (F.size(vector_col) == size) & finite & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    return map_batches(df.where(usable).select(F.col(id_col).cast("long"), vector_col), pack, "id long, vector binary")


def least_score(rows: DataFrame, queries: DataFrame, k: int, kind: str, recall: float) -> float:
    """The least score of a probe at which ``recall`` of a query sample's neighbours are found.

    At most ``SAMPLE_QUERIES`` queries are compared with all rows; every task keeps its ``k``
    nearest rows for each of them.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toPandas()
    if sample.empty:
        return -np.inf
    sample_ids, asked = sample["id"].to_numpy(), _matrix(sample["vector"], kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, object))] * len(asked)
        for batch in slices(batches):
            ids, packed = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
            table = _matrix(batch.column(1), kind)
            for i, query in enumerate(asked):
                other = np.flatnonzero(ids != sample_ids[i])
                merged = [np.r_[a, b] for a, b in zip(best[i], (distances(table[other], query), ids[other], packed[other]))]
                keep = nearest(merged[0], merged[1], k)
                best[i] = tuple(column[keep] for column in merged)
        sizes = [len(b[0]) for b in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(asked)), sizes)), pa.array(np.concatenate([b[0] for b in best])),
             pa.array(np.concatenate([b[1] for b in best])), pa.array([v for b in best for v in b[2]], pa.binary())],
            names=["query", "distance", "id", "vector"])

    ranked = Window.partitionBy("query").orderBy("distance", "id")
    found = (map_batches(rows, compare, "query long, distance double, id long, vector binary")
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).toPandas())
    if found.empty:
        return -np.inf
    near, of = _matrix(found["vector"], kind), found["query"].to_numpy()
    reached = np.full(len(found), -np.inf)
    for table in range(TABLES):
        first, second = axis_scores(asked, table)
        at = codes(near, table)
        reached = np.maximum(reached, first[of, at // second.shape[1]] + second[of, at % second.shape[1]])
    return float(np.quantile(reached, 1 - recall))


class Blocks:
    """Numbers blocks of about ``BLOCK_ROWS`` vectors whose codes follow one another.

    A code with more vectors than that is cut into several blocks.
    """

    def __init__(self, sizes: dict[tuple[int, int], int], n_codes: int):
        self.first = np.zeros((TABLES, n_codes), np.int64)
        self.cuts = np.ones((TABLES, n_codes), np.int64)
        number, filled, previous = -1, BLOCK_ROWS, 0
        for (table, code), size in sorted(sizes.items()):
            if filled + size > BLOCK_ROWS or table != previous:
                number, filled, previous = number + 1, 0, table
            self.first[table, code], self.cuts[table, code] = number, -(-size // BLOCK_ROWS)
            number, filled = number + self.cuts[table, code] - 1, filled + size
        self.used = [np.array(sorted(c for t, c in sizes if t == table), np.int64) for table in range(TABLES)]

    def of_rows(self, table: int, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.first[table, at] + ids % self.cuts[table, at]

    def of_query(self, table: int, scores: np.ndarray, least: float) -> np.ndarray:
        """The blocks that hold a code of at least that score."""
        at = self.used[table][scores[self.used[table]] >= least]
        first, cuts = self.first[table, at], self.cuts[table, at]
        spread = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        return np.unique(np.repeat(first, cuts) + spread)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = 0.96) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each query, by Euclidean distance.

    Returns query_id, rank (from 1), ``id_col`` and score, the distance in double precision;
    ties go to the smaller identifier. A query never finds a row with its own identifier. It
    gets ``k`` rows wherever there are so many: a query whose probes hold fewer is compared
    with all rows.

    Vectors take no part if they are null, zero, without an identifier, of another length
    than most, or hold null or non-finite components. Of rows that repeat an identifier, the
    nearest counts; of queries that do, the smallest vector.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    result = f"query_id long, rank int, `{id_col}` long, score double"
    length = vectors.groupBy(F.size(vector_col).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], result)
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    rows = stored(_packed(vectors, id_col, vector_col, kind, length.n), "neighbours")
    asked = stored(_packed(queries, id_col, vector_col, kind, length.n).groupBy("id").agg(F.min("vector").alias("vector")),
                   "neighbours")
    least = least_score(rows, asked, k, kind, recall)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = _matrix(batch.column(0), kind)
            for number in range(TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(table), number)), pa.array(codes(table, number))],
                                                 names=["table", "code"])

    # One count for each code of each table: their number depends on the vectors' length alone.
    counted = map_batches(rows.select("vector"), encode, "table long, code long").groupBy("table", "code").count()
    axes = 2 << max(0, length.n - 1).bit_length()
    blocks = shared(spark, Blocks({(t, c): n for t, c, n in counted.collect()}, axes * axes))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = _matrix(batch.column(1), kind)
            for number in range(TABLES):
                at = codes(table, number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks.value.of_rows(number, at, batch.column(0).to_numpy())), pa.array(at), *batch.columns],
                    names=["block", "code", "id", "vector"])

    def probes(least: float) -> Callable:
        def to_probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 500):
                table = _matrix(batch.column(1), kind)
                for number in range(TABLES):
                    first, second = axis_scores(table, number)
                    reached = [blocks.value.of_query(number, np.add.outer(a, b).ravel(), least) for a, b in zip(first, second)]
                    places = np.repeat(np.arange(len(table)), [len(r) for r in reached])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(reached)), pa.array(np.full(len(places), number)),
                         *(column.take(pa.array(places)) for column in batch.columns)],
                        names=["block", "table", "id", "vector"])

        return to_probed

    def search(least: float) -> Callable:
        def in_block(here: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(here) and len(asking):
                ids, table, at = here["id"].to_numpy(), _matrix(here["vector"], kind), here["code"].to_numpy()
                wanted = _matrix(asking["vector"], kind)
                first, second = axis_scores(wanted, int(asking["table"].iloc[0]))
                for i, query_id in enumerate(asking["id"]):
                    fits = first[i, at // axes] + second[i, at % axes] >= least
                    near = np.flatnonzero(fits & (ids != query_id))
                    if len(near):
                        apart = distances(table[near], wanted[i])
                        # Rows that repeat an identifier must not take several places.
                        best = nearest(apart, ids[near], k) if len(near) <= k or len(np.unique(ids[near])) == len(near) \
                            else np.lexsort((ids[near], apart))
                        out.append(pd.DataFrame({"query_id": query_id, "id": ids[near][best], "score": apart[best]}))
            return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

        return in_block

    placed = map_batches(rows, to_blocks, "block long, code long, id long, vector binary")

    def found(asking: DataFrame, least: float) -> DataFrame:
        probed = map_batches(asking, probes(least), "block long, table long, id long, vector binary")
        pairs = (placed.groupBy("block").cogroup(probed.groupBy("block"))
                 .applyInPandas(search(least), "query_id long, id long, score double"))
        ranked = Window.partitionBy("query_id").orderBy("score", "id")
        return (pairs.groupBy("query_id", "id").agg(F.min("score").alias("score"))
                .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))

    near = stored(found(asked, least), "neighbours")
    enough = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    few = stored(asked.join(enough, "id", "left_anti"), "neighbours")
    if not few.isEmpty():
        near = near.join(enough, near["query_id"] == enough["id"], "left_semi").unionByName(found(few, -np.inf))
    return near.select("query_id", "rank", F.col("id").alias(id_col), "score")
