"""Remove passages that occurred earlier in the corpus, byte by byte.

A byte goes when a string of 100 bytes that covers it also starts earlier. The strings are
found by bucket-pointer refinement: they are put into buckets by a short q-gram, and a bucket
that holds different strings is dealt again by the pair of its members' bucket identifiers at
this and a later offset, until the strings of a bucket agree in all 100 bytes.

Not every string is a row. Each has one anchor, its shortest q-gram with the smallest hash, so
strings that share an anchor lie side by side and are handled as one stretch, which is cut
into shorter ones as its buckets are refined. At every depth

1. each task keeps the first of equal stretches and marks the others as covered;
2. of each bucket it sends one stretch to the bucket's task. Where it has seen different ones,
   the bucket needs refining whatever other tasks hold, and the rest can go anywhere;
3. the bucket's task compares what it got and refines buckets with different stretches.

So a bucket's task gets a few rows from each other task, however common a passage is. Buckets
with a single stretch, most of any corpus, end at the first depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import map_batches, slices
from tablecraft.llm.near_dedup import mix
from tablecraft.session import stored

LENGTH = 100
# Bytes in which the strings of a bucket agree at each depth; each at most twice the one before.
DEPTHS = (32, 64, 92, LENGTH)
GRAM = DEPTHS[0]
# Bytes of text handled at once in a task; a longer document is handled alone.
BYTES_AT_ONCE = 4_000_000
NO_ID = np.iinfo(np.int64).max
PLACE_BITS = np.uint64(30)

BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(100).integers(0, 2**64, 256, np.uint64)
_POWERS = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if _POWERS.get("size", 0) < size:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
        _POWERS["size"] = size
    return _POWERS["up"][:size], _POWERS["down"][:size]


class Hashes:
    """Hashes of any substring of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])


def stretches(data: np.ndarray, doc: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of consecutive strings of ``LENGTH`` bytes with a common anchor.

    ``doc`` numbers the document of each byte. start is the first string's first byte, count
    the number of strings, lead the anchor's distance from start.
    """
    hashes = Hashes(data)
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return {"start": none, "count": none, "lead": none, "anchor": none.view(np.uint64), "content": none.view(np.uint64)}
    grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
    # The smallest hash and, among equals, the leftmost: its place is in the low bits.
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    size, wanted = 1, LENGTH - GRAM + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    inside = np.flatnonzero(doc[:len(least)] == doc[LENGTH - 1:])
    anchor = (least[inside] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(inside) != 1)]) if len(inside) else inside
    start, count = inside[first], np.diff(np.r_[first, len(inside)])
    return {"start": start, "count": count, "lead": anchor[first] - start, "anchor": grams[anchor[first]],
            "content": hashes.of(start, count + LENGTH - 1)}


def settle(bucket: np.ndarray, content: np.ndarray, ids: np.ndarray, place: np.ndarray,
           state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The new state of each stretch, and whether it is the one that stands for its bucket.

    Of equal stretches all but the first are covered. The same place met again, from a
    repeated row, is a ``REPEAT``. What is left is open if its bucket holds different stretches
    or one that was open before.
    """
    order = np.lexsort((place, ids, content, bucket))
    bucket, content, ids, place, before = (x[order] for x in (bucket, content, ids, place, state))
    in_bucket, equal = np.zeros(len(order), bool), np.zeros(len(order), bool)
    in_bucket[1:] = bucket[1:] == bucket[:-1]
    equal[1:] = in_bucket[1:] & (content[1:] == content[:-1])
    first = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    repeat = equal & (ids == ids[first]) & (place == place[first])
    number = np.cumsum(~in_bucket) - 1
    mixed = np.bincount(number, ~equal + 1.0 * (before == OPEN)) > 1
    after, stands = np.empty(len(order), np.int32), np.empty(len(order), bool)
    after[order] = np.select([repeat, equal, mixed[number]], [REPEAT, COVERED, OPEN], NEW)
    stands[order] = ~in_bucket
    return after, stands


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(t) for t in texts], np.int64)
    return (np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), sizes),
            np.cumsum(sizes) - sizes)


def _parts(ids: list[int], texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    at, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BYTES_AT_ONCE:
            yield ids[at:i], texts[at:i]
            at, size = i, 0
        size += len(text)
    yield ids[at:], texts[at:]


ROW = "bucket long, content long, id long, place long, count int, lead int, state int, bytes binary"
NEW, COVERED, OPEN, REPEAT = 0, 1, 2, 3


def _rows(bucket, content, ids, place, count, lead, state, parts=None) -> pa.RecordBatch:
    longs = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (bucket, content, ids, place)]
    return pa.RecordBatch.from_arrays(
        [*longs, *(pa.array(x.astype(np.int32)) for x in (count, lead, state)),
         pa.nulls(len(ids), pa.binary()) if parts is None else pa.array(parts, pa.binary())],
        names=[f.split()[0] for f in ROW.split(", ")])


def _dealt(bucket, content, ids, place, count, lead, parts=None) -> pa.RecordBatch:
    """New stretches, settled among themselves; only one of each bucket goes to its task."""
    state, stands = settle(bucket, content, ids, place, np.zeros(len(ids), np.int32))
    anywhere = mix(place.view(np.uint64) ^ mix(ids.view(np.uint64)))
    keep = np.flatnonzero(state != REPEAT)
    if parts is not None:
        parts = [parts[i] if state[i] != COVERED else None for i in keep]
    return _rows(*(x[keep] for x in (np.where(stands, bucket, anywhere), content, ids, place, count, lead, state)), parts)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches, in buckets by their anchor."""
    for batch in slices(batches):
        texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
        for ids, some in _parts(batch.column("id").to_pylist(), texts):
            data, doc, begins = _joined(some)
            found = stretches(data, doc)
            owner = doc[found["start"]] if len(data) else found["start"]
            versions = np.array([text_version(t) for t in some], np.int64)
            place = (versions[owner] << 32) + found["start"] - begins[owner]
            id_ = np.array(ids, np.int64)[owner]
            yield _dealt(found["anchor"], found["content"], id_, place, found["count"], found["lead"])


def text_version(text: bytes) -> int:
    """Tells texts apart that share an identifier."""
    return xxhash.xxh3_64_intdigest(text) >> 33


def whole_groups(batches: Iterator[pa.RecordBatch], column: str = "bucket") -> Iterator[pa.Table]:
    """Sorted batches cut so that equal values of ``column`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut == 0 and (not held or held[-1].column(column)[-1].as_py() == values[-1]):
            held.append(batch)
            continue
        yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch], depth: int = 0) -> Iterator[pa.RecordBatch]:
    """Covered stretches, and those of buckets that need refining, cut for the next depth."""
    for table in whole_groups(batches):
        row = {c: table[c].to_numpy() for c in table.column_names if c != "bytes"}
        left = np.flatnonzero(row["state"] != COVERED)
        row["state"] = row["state"].copy()
        row["state"][left] = settle(*(row[c][left] for c in ("bucket", "content", "id", "place", "state")))[0]
        open_ = np.flatnonzero(row["state"] == OPEN)
        done = np.flatnonzero(row["state"] == COVERED)
        if not depth:
            done = np.union1d(done, open_)
        elif len(open_):
            yield _cut(*(row[c][open_] for c in ("id", "place", "count", "lead")),
                       table["bytes"].take(open_).to_pylist(), depth + 1)
        yield _rows(*(x[done] for x in row.values()))


def _cut(ids, place, count, lead, parts: list[bytes], depth: int) -> pa.RecordBatch:
    """Cut stretches so that the strings of each piece agree in ``DEPTHS[depth]`` bytes.

    A string's distance to its anchor tells which piece it belongs to, so equal strings of
    different stretches always come to the same bucket.
    """
    size, before = DEPTHS[depth], DEPTHS[depth - 1]
    width = LENGTH - size + 1
    last = (lead - count + 1) // width
    pieces = lead // width - last + 1
    of = np.repeat(np.arange(len(ids)), pieces)
    piece = last[of] + np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.maximum(0, lead[of] - piece * width - width + 1).astype(np.int64)
    number = np.minimum(count[of] - 1, lead[of] - piece * width) - start + 1
    data, _, begins = _joined(parts)
    hashes, at = Hashes(data), begins[of] + lead[of] - piece * width
    bucket = mix(hashes.of(at, before) ^ mix(hashes.of(at + size - before, before)))
    content = hashes.of(begins[of] + start, number + LENGTH - 1)
    cut = None if size == LENGTH else [parts[i][a:a + n + LENGTH - 1] for i, a, n in zip(of.tolist(), start.tolist(), number.tolist())]
    return _dealt(bucket, content, ids[of], place[of] + start, number, lead[of] - start, cut)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take every open stretch out of its text and cut it for the second depth."""
    for batch in slices(batches, 200):
        rows, parts = [], []
        for id_, version, packed, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "version", "packed", "spans"))):
            text = zstandard.decompress(packed)
            rows += [(id_, (version << 32) + s["at"], s["count"], s["lead"]) for s in spans]
            parts += [text[s["at"]:s["at"] + s["count"] + LENGTH - 1] for s in spans]
        if rows:
            yield _cut(*np.ascontiguousarray(np.array(rows, np.int64).T), parts, 1)


def without_spans(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs, and what is left."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, [s["at"] for s in spans], 1)
    np.add.at(change, [s["at"] + s["count"] + LENGTH - 1 for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for packed, spans in zip(batch.column("packed").to_pylist(), batch.column("spans").to_pylist()):
            text = zstandard.decompress(packed)
            out.append((len(text), *(without_spans(text, spans) if spans else (0, 0, text))))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in slices(batches):
        texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([text_version(t) for t in texts], pa.int64()),
             pa.array([packer.compress(t) for t in texts], pa.binary())], names=["id", "version", "packed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_bytes, n_removed, n_spans, kept.

    Every byte of the UTF-8 text goes that is covered by a string of 100 bytes which also
    starts earlier: in a document with a smaller identifier, or in the same one before it.
    Strings are judged on the input, never across documents. ``kept`` holds the remaining
    bytes, n_spans counts maximal removed runs. A null text counts as empty, a null
    identifier comes last. Rows that repeat an identifier and a text count as one document;
    different texts of one identifier come in an arbitrary, fixed order.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def compared(dealt: DataFrame, depth: int) -> DataFrame:
        return map_batches(dealt.repartition("bucket").sortWithinPartitions("bucket"), partial(_compare, depth=depth), ROW)

    found = stored(compared(map_batches(rows, _stretches, ROW), 0).drop("bytes"), "repeated_passages")
    packed = map_batches(rows, _compress, "id long, version long, packed binary")

    def by_document(spans: DataFrame, *more: str) -> DataFrame:
        at = (F.col("place") % (1 << 32)).cast("int").alias("at")
        return (spans.groupBy("id", F.shiftright("place", 32).alias("version"))
                .agg(F.collect_list(F.struct(at, "count", *more)).alias("spans")))

    open_ = packed.join(by_document(found.where(F.col("state") == OPEN), "lead"), ["id", "version"])
    strings = map_batches(open_, _cut_out, ROW)
    for depth in range(1, len(DEPTHS)):
        strings = compared(strings, depth)
    covered = found.where(F.col("state") == COVERED).select("id", "place", "count").union(
        strings.select("id", "place", "count"))
    left = packed.join(by_document(covered), ["id", "version"], "left").select("id", "packed", "spans")
    out = map_batches(left, _remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
