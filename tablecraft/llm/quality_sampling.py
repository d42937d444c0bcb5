"""Choose documents that resemble a target set by importance resampling.

Two generative models over hashed words and word pairs are counted, one over the target
documents and one over all. A document's log weight is the logarithm of how much likelier
the target model makes its text. Adding Gumbel noise and keeping the largest sums draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import REMEMBERED_CHARS, kept, map_batches, shared, slices
from tablecraft.operators.ordering import with_positions
from tablecraft.session import stored

BUCKETS = 10_000
# Words whose hash a worker remembers; further words are hashed each time.
WORD_MEMORY = 400_000


def buckets_of(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Hash buckets of the words and word pairs of ``text``, repeats included."""
    words, known = text.lower().split(), kept("hashes", dict)
    found = list(map(known.get, words))
    if None in found:
        for i, word in enumerate(words):
            if found[i] is None:
                found[i] = zlib.crc32(word.encode("utf-8", "replace"))
                if len(known) < WORD_MEMORY and len(word) <= REMEMBERED_CHARS:
                    known[word] = found[i]
    single = np.array(found, np.int64)
    pairs = (single[:-1] * 1_000_003 + single[1:]) % 2_147_483_647
    return np.r_[single, pairs] % buckets


def model_counts(docs: DataFrame, target_col: str, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of each bucket in target rows and in all rows, as a (2, buckets) array.

    Every task sums its own rows, so only one row per task and bucket is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in slices(batches):
            for text, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = np.bincount(buckets_of(text or "", buckets), minlength=buckets)
                counts[1] += seen
                if good:
                    counts[0] += seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts[0]), pa.array(counts[1])],
                                         names=["bucket", "target", "everything"])

    sums = (map_batches(docs.select(text_col, target_col), count, "bucket long, target long, everything long")
            .groupBy("bucket").agg(F.sum("target"), F.sum("everything")).collect())
    counts = np.zeros((2, buckets), np.int64)
    for bucket, target, everything in sums:
        counts[:, bucket] = target, everything
    return counts


def resample(docs: DataFrame, share: float, target_col: str, id_col: str = "doc_id", text_col: str = "text",
             buckets: int = BUCKETS, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, log_weight, noisy_weight, selected.

    ``target_col`` is true for rows of the target set. ``share`` of all rows (0 to 1, rounded
    to whole rows) is selected: those with the largest log weight plus Gumbel noise, ties to
    the smaller identifier. The noise depends on the identifier and ``seed`` alone, so equal
    calls draw equal samples, also after a lost executor. A null or empty text has log
    weight 0.
    """
    counts = model_counts(docs, target_col, text_col, buckets) + 1.0
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    ratio = shared(docs.sparkSession, logs[0] - logs[1])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            weights = [float(ratio.value[buckets_of(t or "", buckets)].sum()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())],
                                             names=[id_col, "log_weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    weights = map_batches(docs.select(id_col, text_col), weigh, f"`{id_col}` {kind}, log_weight double")
    # A uniform number strictly between 0 and 1 from 52 bits of the hash.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 12) + 0.5) / float(1 << 52)
    noisy = stored(weights.withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))), "resample")
    wanted = round(share * noisy.count())
    placed = with_positions(noisy, [F.desc("noisy_weight"), F.asc(id_col)], name="_place")
    return placed.select(id_col, "log_weight", "noisy_weight", (F.col("_place") < wanted).alias("selected"))
