"""Align the tokens of two tokenizers over the same bytes.

Both tokenizers cover a text's bytes without gaps, so each is a rising list of token ends. The
shorter list is searched in the longer one by galloping: steps of doubling size from a guess
until the value is enclosed, then halving. Ends found in both lists cut the text into groups
that neither tokenizer crosses, and the differences between the ranks of neighbouring ends are
the ranges of tokens that overlap.

How many documents link a pair of ids is counted over the whole corpus. Counts of the most
frequent pairs, a bounded table, go to every task; those of all others are joined.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import kept, map_batches, shared, slices
from tablecraft.llm.packing import byte_symbols, word_encoder
from tablecraft.llm.piece_spans import SPACE, piece_encoder
from tablecraft.session import stored

# Pairs whose counts every task holds.
FREQUENT_PAIRS = 500_000
# Pairs that a task counts before it hands the counts on.
PAIRS_AT_ONCE = 4_000_000


def gallop(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the rising ``values``, how many of the rising numbers ``among`` are smaller."""
    size = len(among)
    if not size:
        return np.zeros(len(values), np.int64)
    low = np.arange(len(values)) * size // max(1, len(values))
    high = low.copy()
    # The answer lies from low to high once the number before low is smaller and that at high is not.
    ahead = among[low] < values
    right, left = np.flatnonzero(ahead), np.flatnonzero(~ahead)
    low[right] += 1
    step = 1
    while len(right):
        high[right] = np.minimum(low[right] + step, size)
        right = right[high[right] < size]
        right = right[among[high[right]] < values[right]]
        low[right] = high[right] + 1
        step *= 2
    step = 1
    while len(left):
        low[left] = np.maximum(high[left] - step, 0)
        left = left[low[left] > 0]
        left = left[among[low[left] - 1] >= values[left]]
        high[left] = low[left] - 1
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = among[middle] < values[open_]
        low[open_] = np.where(smaller, middle + 1, low[open_])
        high[open_] = np.where(smaller, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    return low


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between two lists of token ends that share their last end.

    Returns the tokens of each side for every overlapping pair, in order, and for each side
    whether a token's end is also one of the other side.
    """
    swapped = len(ends_a) > len(ends_b)
    short, long = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    if not len(short):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),) * 2
    last = gallop(short, long)
    common = long[last] == short
    first = np.r_[0, (last + common)[:-1]]
    count = last - first + 1
    of_short = np.repeat(np.arange(len(short)), count)
    of_long = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
    common_long = np.zeros(len(long), bool)
    common_long[last[common]] = True
    return (of_long, of_short, common_long, common) if swapped else (of_short, of_long, common, common_long)


def group_order(cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token stands when every group lists its first side, then its second."""
    ends_a, ends_b = np.flatnonzero(cuts_a) + 1, np.flatnonzero(cuts_b) + 1
    group_a, group_b = np.cumsum(cuts_a) - cuts_a, np.cumsum(cuts_b) - cuts_b
    return np.arange(len(cuts_a)) + np.r_[0, ends_b][group_a], np.arange(len(cuts_b)) + ends_a[group_b]


class TwoTokenizers:
    """Encodes a text with a byte-level and a SentencePiece tokenizer and keeps each token's bytes."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = word_encoder(tokenizer_json), piece_encoder(model)
        symbols, vocabulary = byte_symbols(), json.loads(tokenizer_json)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(symbols[c] for c in token if c in symbols)
        pieces = self.b.model
        self.bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(pieces.vocab_size())]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Each id in decimal with what follows it inside and at the end of its half of a group.
        self.written = [f"{i}{mark}" for t, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(t)) for mark in marks]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both, or none where they don't spell a space and the text."""
        nothing = np.zeros(0, "<u4")
        if not text:
            return nothing, nothing
        spelled = b" " + text.encode()
        a, b = np.frombuffer(self.a.encode_plain(" " + text), "<u4"), self.b.encode(text)[0]
        same = all(b"".join(map(table.__getitem__, ids.tolist())) == spelled for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else (nothing, nothing)

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Counts, a digest of the groups, and the linked pairs of ids of every text."""
        encoded = [self.encode(text) for text in texts]
        (a, b), cut = ([np.concatenate([e[side] for e in encoded]).astype(np.int64) for side in (0, 1)],
                       [np.cumsum([0] + [len(e[side]) for e in encoded]) for side in (0, 1)])
        # All texts are one long text here: each one's last token ends in both lists.
        of_a, of_b, cuts_a, cuts_b = overlaps(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        pairs = a[of_a] << 32 | b[of_b]
        at_a, at_b = group_order(cuts_a, cuts_b)
        written = np.empty(len(a) + len(b), np.int64)
        written[at_a] = 2 * a + cuts_a
        written[at_b] = 2 * (b + len(self.bytes_a)) + cuts_b
        links = np.searchsorted(of_a, cut[0])
        groups = np.r_[0, np.cumsum(cuts_a)][cut[0]]
        digests, distinct, times = [], [], []
        for (start, end), (first, last) in zip(pairwise((cut[0] + cut[1]).tolist()), pairwise(links.tolist())):
            text = "".join(map(self.written.__getitem__, written[start:end].tolist()))[:-1]
            digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            found, count = np.unique(pairs[first:last], return_counts=True)
            distinct.append(found.tobytes())
            times.append(count.astype("<u4").tobytes())
        return {"n_a": np.diff(cut[0]), "n_b": np.diff(cut[1]), "n_groups": np.diff(groups), "n_links": np.diff(links),
                "groups_sha256": digests, "pairs": distinct, "times": times}


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count in how many rows each pair occurs, a bounded number of pairs at a time."""
    def counted(pairs: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, at = np.unique(pairs, return_inverse=True)
        return distinct, np.bincount(at, rows, len(distinct)).astype(np.int64)

    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in slices(batches):
        pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
        held = counted(np.r_[held[0], pairs], np.r_[held[1], np.ones(len(pairs), np.int64)])
        if len(held[0]) > PAIRS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["pair", "docs"])
            held = held[0][:0], held[1][:0]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["pair", "docs"])


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text", frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level tokenizer and a SentencePiece model in every text.

    One row per row of ``docs``: ``id_col``, n_a and n_b (tokens), n_groups, n_links
    (overlapping pairs of tokens), n_best (links to the piece that their byte-level id is
    linked with in most documents, ties included), count_sum (over all links, the number of
    documents that link this pair of ids) and groups_sha256, a digest of the ids in groups.

    The text is read with a space before it, which SentencePiece adds by itself; special
    tokens in it are ordinary text. A null or empty text has no tokens, and neither has one
    whose bytes the tokens of either side don't spell. Repeated rows count as documents.
    """
    with open(tokenizer_file, encoding="utf-8") as source, open(model_file, "rb") as model:
        files = shared(docs.sparkSession, (source.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = kept("both", lambda: TwoTokenizers(*files.value))
        for batch in slices(batches, 200):
            found = both.align(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], names=[id_col, *found])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = map_batches(docs.select(id_col, text_col), align, f"`{id_col}` {kind}, {counts}, pairs binary, times binary")
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment")

    pairs = stored(map_batches(aligned.select("pairs"), _tally, "pair long, docs long")
                   .groupBy("pair").agg(F.sum("docs").alias("docs")), "alignment").withColumn("a", F.shiftright("pair", 32))
    # One row per id of the vocabulary.
    highest = pairs.groupBy("a").agg(F.max("docs").alias("highest"))
    rated = pairs.join(F.broadcast(highest), "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    frequent = rated.orderBy(F.desc("docs"), "pair").limit(frequent_pairs).toPandas().sort_values("pair")
    known = shared(docs.sparkSession, tuple(frequent[c].to_numpy() for c in ("pair", "docs", "best")))

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """All pairs of a batch: their row, the pair, its links, its place among the frequent, and whether it is one."""
        found = [np.frombuffer(p, np.int64) for p in batch.column("pairs").to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        found = np.concatenate(found)
        times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
        frequent = known.value[0]
        at = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
        return rows, found, times, at, frequent[at] == found if len(frequent) else np.zeros(len(found), bool)

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, _, times, at, is_known = look_up(batch)
            rows, times, at = rows[is_known], times[is_known], at[is_known]
            docs_of, best = known.value[1][at], known.value[2][at]
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(n_best, rows, times * best)
            np.add.at(count_sum, rows, times * docs_of)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(n_best), pa.array(count_sum)],
                                             names=["_row", "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, found, times, _, is_known = look_up(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row").take(pa.array(rows[~is_known])), pa.array(found[~is_known]), pa.array(times[~is_known])],
                names=["_row", "pair", "times"])

    stored_pairs = aligned.select("_row", "pairs", "times")
    rare = (map_batches(stored_pairs, others, "_row long, pair long, times long").join(rated, "pair")
            .select("_row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("docs")).alias("count_sum")))
    sums = (map_batches(stored_pairs, add_frequent, "_row long, n_best long, count_sum long").unionByName(rare)
            .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "_row").select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
