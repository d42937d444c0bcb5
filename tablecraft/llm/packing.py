"""Pack tokenised documents into training sequences of a fixed length.

Each document becomes token ids plus an end marker; only documents longer than a
sequence are cut. Pieces are placed by the sum-of-squares rule: of all open sequences
(and a new one) a piece goes where the sum over gap sizes of (open sequences with that
gap) squared becomes smallest, which keeps many different gaps available. The rule needs
only the count of open sequences per gap, so a packer's memory does not depend on how
many sequences it has closed. What is still open when a packer's input ends is taken out
and placed again from the longest piece down into the tightest gap.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import REMEMBERED_CHARS, kept, map_batches, shared, slices
from tablecraft.session import stored

# Pieces that one packer places. More packers run as the input grows; each leaves at most
# a few sequences unfilled.
PIECES_PER_PACKER = 50_000
# Words whose ids a worker remembers; further words are encoded each time.
WORD_MEMORY = 400_000
WORD_START = re.compile(r"(?<=\S) (?=\S)")
SPACES = re.compile(r"^ | $|\s |\s\s")
# How the tokenizer's byte-level step splits text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def byte_symbols() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering words seen before.

    A single space between two visible characters always starts a new pre-token, so the
    text can be cut there and the parts encoded alone. When token ids follow the merge
    order, as they do in vocabularies trained that way, tiktoken encodes with the same
    vocabulary and gives the same ids faster. Added tokens, such as an end marker written in
    the text, are taken out first and become their own ids, as the tokenizers library does.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        model = json.loads(tokenizer_json)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        added = model["added_tokens"]
        # Added tokens that take in spaces or need word boundaries are left to the library.
        self.whole = any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added) or (
            bool(model["normalizer"]) and any(t["normalized"] for t in added))
        self.added = {t["content"]: struct.pack("<I", t["id"]) for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split
        order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if (model["pre_tokenizer"]["type"] == "ByteLevel" and not model["normalizer"] and not self.whole
                and order == sorted(order)):
            symbols = byte_symbols()
            ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in self.added}
            self.ids = tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        else:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            self.ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.words: dict[str, bytes] = {}

    def _packed(self, text: str) -> bytes:
        ids = self.ids(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.added):
            return self.encode_plain(text)
        if self.whole:
            return self._packed(text)
        parts = self.split_added(text)
        return b"".join(self.added[part] if i % 2 else self.encode_plain(part) for i, part in enumerate(parts) if part)

    def encode_plain(self, text: str) -> bytes:
        """The ids of ``text`` with added tokens in it taken as ordinary text."""
        first, *rest = WORD_START.split(text) if SPACES.search(text) else text.split(" ")
        known = self.words
        parts = list(map(known.get, rest))
        if None in parts:
            for i, word in enumerate(rest):
                if parts[i] is None:
                    parts[i] = self._packed(" " + word)
                    if len(known) < WORD_MEMORY and len(word) <= REMEMBERED_CHARS:
                        known[word] = parts[i]
        return self._packed(first) + b"".join(parts)


def word_encoder(tokenizer_json: str) -> WordEncoder:
    return kept(("words", tokenizer_json), lambda: WordEncoder(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", compress: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    Returns ``id_col``, piece (from 0), start (tokens before it), length and ids (packed
    little-endian unsigned 32-bit integers). A document longer than ``capacity`` is cut
    into full pieces, with the short one first. A null text counts as empty and gives the
    end marker alone; repeated rows give repeated pieces. With ``compress``, ids come
    compressed for storing and shuffling; ``plain_ids`` turns them back.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    tokenizer = shared(docs.sparkSession, tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        pack = zstandard.ZstdCompressor(level=1).compress if compress else bytes
        for batch in slices(batches):
            ids, numbers, starts, lengths, parts = [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packed = encoder.encode(text or "") + end
                total = len(packed) // 4
                at, number = 0, 0
                while at < total:
                    size = total % capacity or capacity if at == 0 else capacity
                    ids.append(doc)
                    numbers.append(number)
                    starts.append(at)
                    lengths.append(size)
                    parts.append(pack(packed[4 * at:4 * (at + size)]))
                    at, number = at + size, number + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), pieces, f"`{id_col}` {kind}, {PIECE_SCHEMA}")


def plain_ids(pieces: DataFrame) -> DataFrame:
    """The pieces of ``token_pieces(compress=True)``, whatever columns were added, with plain ids."""
    at = pieces.columns.index("ids")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in slices(batches):
            ids = pa.array([unpacker.decompress(i) for i in batch.column(at).to_pylist()], pa.binary())
            yield batch.set_column(at, "ids", ids)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(pieces, unpack, fields)


def place(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, in the order given."""
    sequence = np.empty(len(sizes), np.int64)
    open_count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    gap_of: list[int] = []
    for i, size in enumerate(sizes.tolist()):
        gap = capacity
        if size < capacity:
            # Leaving gap g and making gap g - size changes the sum by 2 * (N[g - size] - N[g]) + 2.
            gain = open_count[size:capacity] - open_count[:capacity - size]
            gain[open_count[size:capacity] == 0] = np.iinfo(np.int64).min
            best = int(gain.argmax())
            if open_count[size + best] and gain[best] >= -open_count[capacity - size]:
                gap = size + best
        if gap == capacity:
            target = len(gap_of)
            gap_of.append(capacity)
        else:
            target = waiting[gap].pop()
            open_count[gap] -= 1
        left = gap - size
        gap_of[target] = left
        sequence[i] = target
        if left:
            waiting[left].append(target)
            open_count[left] += 1
    _refill(sizes, sequence, np.array(gap_of, np.int64), capacity)
    _, sequence = np.unique(sequence, return_inverse=True)
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.r_[True, np.diff(sequence[order]) != 0]
    offset = np.empty(len(sizes), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return sequence, offset


def _refill(sizes: np.ndarray, sequence: np.ndarray, gap_of: np.ndarray, capacity: int) -> None:
    """Place the pieces of unfilled sequences again, longest first into the tightest gap;
    keep the new places if they need fewer sequences."""
    loose = np.flatnonzero(gap_of[sequence] > 0)
    if not len(loose):
        return
    loose = loose[np.argsort(-sizes[loose], kind="stable")]
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    has = np.zeros(capacity + 1, bool)
    has[capacity] = True
    places, opened = [], 0
    for size in sizes[loose].tolist():
        gap = size + int(has[size:].argmax())
        if gap < capacity:
            target = waiting[gap].pop()
            has[gap] = bool(waiting[gap])
        else:
            target, opened = opened, opened + 1
        waiting[gap - size].append(target)
        has[gap - size] = True
        places.append(target)
    has[0] = False
    if opened < len(np.unique(sequence[loose])):
        sequence[loose] = len(gap_of) + np.array(places)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, size_col: str = "length",
                pieces_per_packer: int = PIECES_PER_PACKER) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces.

    Pieces are dealt to packers by a hash of the whole row, so equal ids or a common source
    do not gather in one, and each packer takes them in a fixed order: a repeated task
    gives the same places. Sequences are gapless from offset 0. Sizes must be between 1
    and ``capacity``; anything else, null included, fails the job. The columns of
    ``pieces`` should be small: keep token ids aside and join them by document and piece.
    """
    out = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(out), "pack_pieces")
    packers = max(1, -(-pieces.count() // pieces_per_packer))
    dealt = (pieces.repartition(packers, F.pmod(F.xxhash64(*out), F.lit(1 << 20)))
             .sortWithinPartitions(F.xxhash64(*out), *out))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table[size_col].to_numpy()
        if table[size_col].null_count or sizes.min() < 1 or sizes.max() > capacity:
            raise ValueError(f"{size_col} must be between 1 and {capacity}")
        sequence, offset = place(sizes.astype(np.int64), capacity)
        base = TaskContext.get().partitionId() << 40
        yield from (table.append_column("sequence_id", pa.array(sequence + base))
                    .append_column("offset", pa.array(offset)).to_batches())

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(dealt, pack, f"{fields}, sequence_id long, offset long")
