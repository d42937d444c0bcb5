"""Link documents whose sets of word shingles have a Jaccard similarity above a threshold.

Two similar sets differ in few shingles. The shingle domain is cut into one part more than
sets of a size band can have differences; a differing shingle changes one part only, so at
least one part is the same in both sets. The content of each non-empty part is a signature,
which for all but small sets stands for several shingles at once. A set needs only the
first of its signatures, in an order that all sets share: one more than it can differ by.
Parts made of frequent shingles come last in that order, so a line that many documents
contain rarely leads to a candidate.

Documents with equal sets are one node. Candidates are compared in full, first each with the
smallest node of its signature. Near copies share many signatures and mostly have the same
smallest node in them, so all nodes with one smallest node form a single group. Where a group
still holds several components, its other nodes are compared too. No similar pair of different
components stays uncompared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import map_batches, shared, slices
from tablecraft.operators.components import connected_components
from tablecraft.session import stored

SHINGLE_WORDS = 5
# Similarity in hundredths, so that the comparison is exact.
SIMILARITY = 75
# Longer words, in bytes, are hashed one by one.
LONG_WORD = 32
# Shingles are counted in a table with a slot for each value of their top 24 bits. Those of a
# slot are frequent when they occur at least so often, and in this share of all documents.
# This only changes which signatures are taken first, never the result.
SLOT_SHIFT, SLOTS = np.uint64(40), 1 << 24
FREQUENT_IN, FREQUENT_SHARE = 3, 1.5e-4
# Slots that travel together when the counts of all tasks are added up.
BLOCK_SLOTS = 1 << 16
# Texts hashed at once. Hashing takes many times the memory of the texts themselves.
TEXTS_AT_ONCE = 100
# In each round the next nodes of a group are compared with all its later ones: one node
# first, then this many times more in every further round, up to what a task can hold.
GROWTH, MOST_PIVOTS = 32, 16_384
NO_ID = np.iinfo(np.int64).max

def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; ``data`` goes on for eight bytes after the last one."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64)
    for done in range(0, LONG_WORD, 8):
        at = np.flatnonzero(lengths > done)
        unused = np.maximum(8 - (lengths[at] - done), 0).astype(np.uint64) * np.uint64(8)
        hashes[at] = mix(hashes[at] + (eights[starts[at] + done] << unused))
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return hashes


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer
    words than a shingle has its whole sequence as one; without words the set is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return [np.zeros(0, np.uint64)] * len(texts)
    data = texts.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes().lower() + bytes(8)
    ends = ends - ends[0]
    letters = np.frombuffer(data, np.uint8)[:-8]
    inside = np.r_[False, (letters != 32) & (letters - np.uint8(9) > 4), False]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # Words end with their text.
    cuts = ends[(ends > 0) & (ends < len(letters))]
    first[cuts], last[cuts - 1] = inside[cuts + 1], inside[cuts]
    starts = np.flatnonzero(first)
    hashes = _word_hashes(data, starts, np.flatnonzero(last) + 1 - starts)
    whole = _combined(hashes, SHINGLE_WORDS)
    out = []
    for begin, end in pairwise(np.searchsorted(starts, ends)):
        if end - begin >= SHINGLE_WORDS:
            found = np.sort(whole[begin:end - SHINGLE_WORDS + 1])
            out.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            out.append(_combined(hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64))
    return out


def _combined(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words in a row."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:count + i]
    return mix(total)


def shingles(text: str | None) -> np.ndarray:
    """The set of one text."""
    return shingle_sets(pa.array([(text or "").encode("utf-8", "surrogatepass")], pa.binary()))[0]


def set_key(found: np.ndarray) -> int:
    """One signed 64-bit key for a set of shingles."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def bands(size: int, similarity: int = SIMILARITY) -> list[int]:
    """Size bands in which a set must have signatures: its own, where it may be the larger
    set of a pair, and the next one if a similar set can be that large. Each band holds the
    sizes from a power of two up to the next."""
    own, largest = size.bit_length(), size * 100 // similarity
    return [own] if largest.bit_length() == own else [own, own + 1]


def parts_of(band: int, similarity: int = SIMILARITY) -> int:
    """Parts of the shingle domain for sets of that band.

    Similar sets A and B have at most (|A| + |B|) * (1 - s) / (1 + s) differences. Small sets
    get so many parts that hardly two shingles meet in one.
    """
    largest = (1 << band) - 1
    return 64 << band if band <= 6 else 1 + 2 * largest * (100 - similarity) // (100 + similarity)


def signatures(found: np.ndarray, frequent: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """The signatures of a set of shingles, as signed 64-bit numbers."""
    out = []
    # |A ^ B| <= |A + B| * (1 - s) / (1 + s) and |B| <= |A| / s bound the differences.
    differences = len(found) * (100 - similarity) // similarity
    rare = ~frequent[found >> SLOT_SHIFT]
    for band in bands(len(found), similarity):
        scattered = mix(found + np.uint64(band))
        order = np.argsort(scattered)
        scattered = scattered[order]
        part = (scattered >> np.uint64(32)) * np.uint64(parts_of(band, similarity)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        content = mix(np.add.reduceat(scattered, starts) + np.uint64(band))
        # The top bit puts parts of frequent shingles last; the rest is the shared order.
        frequent_only = ~np.logical_or.reduceat(rare[order], starts)
        key = (content >> np.uint64(1)) | (frequent_only.astype(np.uint64) << np.uint64(63))
        out.append(np.partition(key, differences)[:differences + 1] if len(key) > differences + 1 else key)
    return np.concatenate(out).view(np.int64)


def sketch(found: np.ndarray) -> np.ndarray:
    """One bit for each part of the shingle domain: whether the set has an odd number there.

    A differing shingle flips one bit, so two sets have at least as many differences as their
    sketches have unlike bits. With 4 to 8 parts for each shingle few flips meet in one part.
    """
    parts = 64 << max(0, len(found).bit_length() - 4)
    counts = np.bincount((found % np.uint64(parts)).astype(np.int64), minlength=parts)
    return np.packbits(counts % 2 == 1).view(np.uint64)


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes, similarity: int = SIMILARITY):
    """False only if more bits differ than similar sets of that total size can have differences.

    Either side can be a table with one sketch a row; the result then has an entry for each.
    """
    while a.shape[-1] != b.shape[-1]:
        a, b = (b, a) if a.shape[-1] > b.shape[-1] else (a, b)
        half = b.shape[-1] // 2
        b = b[..., :half] ^ b[..., half:]
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64) * (100 + similarity) <= sizes * (100 - similarity)


def is_similar(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    if min(len(a), len(b)) * 100 < similarity * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.unique(np.r_[a, b]))
    return 100 * common >= similarity * (len(a) + len(b) - common)


def marked(frequent: np.ndarray) -> np.ndarray:
    """A table that tells whether a shingle has the slot of a frequent one."""
    table = np.zeros(SLOTS, bool)
    table[frequent >> SLOT_SHIFT] = True
    return table


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the shingles of this task's texts take each slot, in compressed blocks.

    The table holds small numbers. Before one could overflow, the counts so far are sent and
    the table starts anew.
    """
    counts, most = np.zeros(SLOTS, np.uint16), np.iinfo(np.uint16).max
    for batch in slices(batches, TEXTS_AT_ONCE):
        slots, times = np.unique(np.concatenate(shingle_sets(batch.column(0))) >> SLOT_SHIFT, return_counts=True)
        while len(slots):
            added = np.minimum(times, most - counts[slots])
            counts[slots] += added.astype(np.uint16)
            left = times > added
            slots, times = slots[left], (times - added)[left]
            if len(slots):
                yield from _packed_counts(counts)
                counts[:] = 0
    yield from _packed_counts(counts)


def _packed_counts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=1)
    for block, part in enumerate(counts.reshape(-1, BLOCK_SLOTS)):
        if part.any():
            packed = packer.compress(part.astype(np.min_scalar_type(part.max())).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([packed], pa.binary())],
                                             names=["block", "counts"])


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The table of the slots whose shingles are frequent among all documents."""
    least = max(FREQUENT_IN, math.ceil(FREQUENT_SHARE * docs.count()))

    def often(blocks: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK_SLOTS, np.int64)
        for packed in blocks["counts"]:
            part = zstandard.decompress(packed.as_py())
            total += np.frombuffer(part, f"u{len(part) // BLOCK_SLOTS}")
        return pa.table({"block": blocks["block"][:1], "often": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    counts = map_batches(docs.select("_text"), _slot_counts, "block int, counts binary")
    found = counts.groupBy("block").applyInArrow(often, "block int, often binary").collect()
    slots = [block * BLOCK_SLOTS + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))) for block, bits in found]
    return marked(np.concatenate([np.zeros(0, np.int64), *slots]).astype(np.uint64) << SLOT_SHIFT)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, TEXTS_AT_ONCE):
        found = shingle_sets(batch.column("_text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id"), pa.array([len(f) for f in found], pa.int64()),
             pa.array([set_key(f) if len(f) else None for f in found], pa.int64()),
             pa.array([sketch(f).tobytes() if len(f) else None for f in found], pa.binary())],
            names=["_id", "n_shingles", "_node", "_sketch"])


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For signatures with several nodes, each node with the first one, its pivot.

    ``more`` tells whether the signature has further nodes, which the pivot does not stand for.

    Rows come sorted by signature and node. The last signature of a batch waits for the
    next batch, as it may go on there.
    """
    held = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.c_[held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0
        held = rows[:, cut:]
        yield _shared(rows[:, :cut])
    yield _shared(held)


def _shared(rows: np.ndarray) -> pa.RecordBatch:
    if rows.shape[1]:
        rows = rows[:, np.r_[True, (np.diff(rows) != 0).any(axis=0)]]  # several tasks can send a node
    starts = np.flatnonzero(np.r_[True, np.diff(rows[0]) != 0]) if rows.shape[1] else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, rows.shape[1]])
    several = np.repeat(sizes > 1, sizes)
    columns = [np.repeat(rows[1][starts], sizes), rows[1], np.repeat(sizes > 2, sizes)]
    return pa.RecordBatch.from_arrays([pa.array(c[several]) for c in columns], names=["pivot", "node", "more"])


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows whose ``_id`` is in ``wanted`` and few others, found without a shuffle.

    One bit for each slot of the hashed identifiers tells whether a wanted one has it.
    """
    slot = F.shiftrightunsigned(F.xxhash64("_id"), int(SLOT_SHIFT))
    blocks = (wanted.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    table = np.zeros((SLOTS // 32_768, 4096), np.uint8)
    for block, bits in blocks:
        table[block - 1] = np.frombuffer(bits, np.uint8)
    sent, columns = shared(rows.sparkSession, table.ravel()), rows.columns

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("_slot").to_numpy()
            yes = sent.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
            yield batch.select(columns).filter(pa.array(yes))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows.withColumn("_slot", slot), pick, fields)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their node; they travel compressed, as candidates carry them through joins."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in slices(batches, TEXTS_AT_ONCE):
        keys = [set_key(found) for found in shingle_sets(batch.column("_text"))]
        packed = [packer.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.column("_text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(keys, pa.int64()), pa.array(packed, pa.binary())],
                                         names=["_id", "_node", "_text"])


def _decoded(packed: bytes) -> np.ndarray:
    return shingles(zstandard.decompress(packed).decode("utf-8", "surrogatepass"))


def _compare(similarity: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Candidates come sorted, so the same text is often asked for again.
        recent = lru_cache(maxsize=64)(_decoded)
        for batch in slices(batches):
            texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            yes = pa.array([is_similar(recent(a), recent(b), similarity) for a, b in texts], pa.bool_())
            yield batch.select(["a", "b"]).filter(yes)

    return compare


def _sift(similarity: int):
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "sizes"))
            yes = [may_be_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), n, similarity)
                   for a, b, n in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(yes, pa.bool_()))

    return sift


class _Pivots:
    """Nodes of one group that all its later nodes are compared with, by length of sketch."""

    def __init__(self) -> None:
        self.by_length: dict[int, list] = {}

    def add(self, node: int, component: int, size: int, mark: np.ndarray) -> None:
        count, rows, marks = self.by_length.get(len(mark), (0, np.zeros((4, 3), np.int64), np.zeros((4, len(mark)), np.uint64)))
        if count == len(rows):
            rows, marks = np.r_[rows, np.zeros_like(rows)], np.r_[marks, np.zeros_like(marks)]
        rows[count], marks[count] = (node, component, size), mark
        self.by_length[len(mark)] = [count + 1, rows, marks]

    def near(self, component: int, size: int, mark: np.ndarray, similarity: int) -> list[int]:
        """Nodes of other components that may be similar."""
        found = []
        # Similar sets have sketches of equal length, or one has twice the other's.
        for length in (len(mark) // 2, len(mark), len(mark) * 2):
            count, rows, marks = self.by_length.get(length, (0, None, None))
            if count:
                rows = rows[:count]
                yes = may_be_similar(marks[:count], mark, rows[:, 2] + size, similarity) & (rows[:, 1] != component)
                found += rows[yes, 0].tolist()
        return found


def _later_pairs(done: int, pivots_now: int, similarity: int):
    """Pairs, in different components, of a group's next nodes and all later ones."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, place, pivots = None, 0, _Pivots()
        for batch in slices(batches):
            out: tuple[list, list] = ([], [])
            for pivot, node, component, size, mark in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if pivot != group:
                    group, place, pivots = pivot, 0, _Pivots()
                place += 1
                if place > done:
                    mark = np.frombuffer(mark, np.uint64)
                    near = pivots.near(component, size, mark, similarity)
                    out[0].extend(near)
                    out[1].extend([node] * len(near))
                    if place <= done + pivots_now:
                        pivots.add(node, component, size, mark)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["a", "b"])

    return pairs


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: int = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_shingles and component_id.

    Two documents link when 100 * intersection >= ``similarity`` * union of their sets of
    distinct 5-word shingles. component_id is the smallest identifier reachable by links,
    the document's own included. A null or empty text has no shingles and links with
    nothing. Repeated rows are members like any other; a null identifier never names a
    component unless all members have none.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.col(text_col).alias("_text"))
    sets = stored(map_batches(rows, _sets, "_id long, n_shingles long, _node long, _sketch binary"), "near_dedup")
    nodes = sets.where("_node is not null").groupBy("_node").agg(F.min("_id").alias("_id"))
    frequent = shared(docs.sparkSession, frequent_shingles(rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, TEXTS_AT_ONCE):
            keys, found = [], []
            for one in shingle_sets(batch.column("_text")):
                key = set_key(one)
                if len(one) and key not in seen:
                    seen.add(key)
                    found.append(signatures(one, frequent.value, similarity))
                    keys.append(np.full(len(found[-1]), key))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))],
                                                 names=["signature", "node"])

    signed = map_batches(rows.select("_text"), sign, "signature long, node long")
    joint = stored(map_batches(signed.repartition("signature").sortWithinPartitions("signature", "node"), _group,
                               "pivot long, node long, more boolean").distinct(), "near_dedup")
    pairs = stored(joint.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(),
                   "near_dedup")
    wanted = stored(joint.select(F.col("node").alias("_node")).distinct().join(nodes, "_node"), "near_dedup")
    sketches = stored(_likely(sets, wanted).join(wanted, ["_node", "_id"]).select("_node", "n_shingles", "_sketch"), "near_dedup")

    def sifted(candidates: DataFrame) -> DataFrame:
        close = (candidates.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
                 .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * similarity)
                 .select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("sizes")))
        return map_batches(close, _sift(similarity), "a long, b long")

    def verified(candidates: DataFrame) -> DataFrame:
        # Only texts that have a candidate are shuffled.
        ends = candidates.select(F.explode(F.array("a", "b")).alias("_node")).distinct()
        chosen = stored(wanted.join(ends, "_node"), "near_dedup")
        packed = map_batches(_likely(rows, chosen), _compress, "_id long, _node long, _text binary")
        texts = stored(packed.join(chosen, ["_node", "_id"]).select("_node", "_text"), "near_dedup")
        first, second = (texts.toDF(end, f"text_{end}").join(candidates.select(end), end, "left_semi") for end in "ab")
        both = candidates.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
        return map_batches(both, _compare(similarity), "a long, b long")

    tested = stored(sifted(pairs), "near_dedup")
    components = connected_components(verified(tested))
    done, pivots = 1, GROWTH
    while True:
        named = (joint.where("more").select("pivot", "node").join(components, "node", "left")
                 .select("pivot", "node", F.coalesce("component", "node").alias("component")))
        mixed = stored(named.groupBy("pivot")
                       .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
                       .where((F.col("low") != F.col("high")) & (F.col("size") > done + 1)).select("pivot"), "near_dedup")
        if mixed.isEmpty():
            break
        left = (named.join(mixed, "pivot").join(sketches.withColumnRenamed("_node", "node"), "node")
                .select("pivot", "node", "component", "n_shingles", "_sketch"))
        new = stored(map_batches(left.repartition("pivot").sortWithinPartitions("pivot", "node"),
                                 _later_pairs(done, pivots, similarity), "a long, b long").distinct()
                     .join(tested, ["a", "b"], "left_anti"), "near_dedup")
        links = stored(verified(new), "near_dedup")
        if not links.isEmpty():
            components = connected_components(links.union(components))
        done, pivots, tested = done + pivots, min(pivots * GROWTH, MOST_PIVOTS), tested.union(new)

    member = (nodes.join(components.withColumnRenamed("node", "_node"), "_node", "left")
              .select("_node", F.coalesce("component", "_node").alias("component"), "_id"))
    least = member.groupBy("component").agg(F.min("_id").alias("_least"))
    known = member.join(least, "component").select("_node", "_least")
    found = sets.join(known, "_node", "left")
    own = F.when(F.col("_id") != NO_ID, F.col("_id"))
    return found.select(own.alias(id_col), "n_shingles",
                        F.when(F.coalesce("_least", "_id") != NO_ID, F.coalesce("_least", "_id")).alias("component_id"))
