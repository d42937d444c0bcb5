"""SentencePiece encoding that keeps each piece's place in the original text.

The text is normalised through the model's compiled character map, always by the longest
matching prefix, while every normalised byte records the source bytes it came from. The
lengths of the pieces then project onto spans of the original UTF-8 text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecraft.llm.common import REMEMBERED_CHARS, kept, map_batches, shared, slices

# Words whose pieces a worker remembers; further words are encoded each time.
WORD_MEMORY = 300_000
SPACE = "▁"
SPACE_BYTES = SPACE.encode()
WORD_START = re.compile(r"(?<=[^ ]) (?=[^ ])")


class CharacterMap:
    """The rules of a model's ``precompiled_charsmap``.

    The map holds a double-array trie of 32-bit units over UTF-8 bytes, whose leaves point
    into a block of zero-terminated replacement strings.
    """

    def __init__(self, compiled: bytes):
        self.units, self.texts = np.zeros(0, "<u4"), b""
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self.units = np.frombuffer(compiled[4:4 + size], "<u4")
            self.texts = compiled[4 + size:]

    def __bool__(self) -> bool:
        return len(self.units) > 0

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at ``at``."""
        if not self:
            return None
        found, unit, node = None, int(self.units[0]), 0
        for end in range(at, len(text)):
            node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
            node ^= text[end]
            unit = int(self.units[node])
            if unit & 0x800000FF != text[end]:
                break
            if unit >> 8 & 1:
                leaf = node ^ (unit >> 10) << ((unit & (1 << 9)) >> 6)
                start = int(self.units[leaf]) & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found


class PieceEncoder:
    """Encodes text with a SentencePiece model and aligns the pieces with the text."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        inner_space = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        # No piece reaches over the start of a word, so words can be encoded alone.
        self.by_word = not (self.map or self.rules.remove_extra_whitespaces or self.suffix or inner_space
                            or not self.rules.add_dummy_prefix or not self.rules.escape_whitespaces
                            or proto.trainer_spec.model_type != proto.trainer_spec.BPE)
        # Bytes of the text that each piece covers when only spaces are rewritten.
        self.covers = np.array([1 if self.model.is_byte(i) else len(p.piece.replace(SPACE, " ").encode())
                                for i, p in enumerate(proto.pieces)], np.int64)
        self.by_word &= self.model.is_byte(self.model.piece_to_id("<0x00>"))
        self.words: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them and the end the source byte it begins at."""
        source = text.encode()
        space = SPACE_BYTES if self.rules.escape_whitespaces else b" "
        trim = self.rules.remove_extra_whitespaces
        out, origin, at = bytearray(), [], 0
        previous_space = trim
        dummy = self.rules.add_dummy_prefix and source.strip(b" " if trim else b"")
        while at < len(source):
            rule = self.map.longest_prefix(source, at)
            if rule:
                size, new = rule
            else:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = source[at:at + size]
            if previous_space and trim:
                new = new.lstrip(b" ")
            if new:
                if dummy and not out and not self.suffix:
                    out += space
                    origin += [at] * len(space)
                new_bytes = new.replace(b" ", space)
                out += new_bytes
                origin += [at] * len(new_bytes)
                previous_space = new.endswith(b" ")
            at += size
        end = at
        if trim:
            while out.endswith(space):
                end = origin[len(out) - len(space)]
                del out[-len(space):], origin[-len(space):]
        if dummy and self.suffix:
            out += space
            origin += [end] * len(space)
        return bytes(out), np.array([*origin, end], np.int64)

    def _aligned(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` and the source byte each piece ends at."""
        ids = self.model.encode(text, num_threads=1)
        surfaces = self.model.encode(text, out_type=str, num_threads=1)
        lengths = [1 if self.model.is_byte(i) else len(s.encode()) for i, s in zip(ids, surfaces)]
        _, origin = self.normalise(text)
        return np.array(ids, "<u4"), origin[np.cumsum(lengths, dtype=np.int64)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids without begin and end, and the byte of ``text`` at which each piece ends.

        A piece begins where the one before it ends; a word's leading space belongs to its
        first piece, and a piece that stands for nothing in the text has an empty span.
        """
        if not self.by_word or not text or SPACE in text:
            return self._aligned(text)
        words = WORD_START.split(text) if "  " in text or " " in (text[0], text[-1]) else text.split(" ")
        known = self.words
        parts = list(map(known.get, words))
        if None in parts:
            for i, word in enumerate(words):
                if parts[i] is None:
                    ids = self.model.encode(word, num_threads=1)
                    parts[i] = struct.pack(f"<{len(ids)}I", *ids)
                    if len(known) < WORD_MEMORY and len(word) <= REMEMBERED_CHARS:
                        known[word] = parts[i]
        ids = np.frombuffer(b"".join(parts), "<u4")
        return ids, np.cumsum(self.covers[ids]) - 1  # the first piece's space is not in the text


def piece_encoder(model: bytes) -> PieceEncoder:
    return kept(("pieces", model), lambda: PieceEncoder(model))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, with begin and end ids, and decode it again.

    Returns ``id_col``, n_tokens, ids, ends and decoded. ``ids`` and ``ends`` are packed
    little-endian unsigned 32-bit integers; ``ends`` holds, for each id, the byte of the
    original text at which its span ends, and a span begins where the one before it ends.
    A null text counts as empty; repeated rows give repeated results.
    """
    with open(model_file, "rb") as source:
        model = shared(docs.sparkSession, source.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        begin, end = encoder.model.bos_id(), encoder.model.eos_id()
        for batch in slices(batches, 500):
            counts, packed, spans, decoded = [], [], [], []
            for text in batch.column(1).to_pylist():
                ids, ends = encoder.encode(text or "")
                ids = np.r_[begin, ids, end].astype("<u4")
                ends = np.r_[0, ends, ends[-1:]] if len(ends) else np.zeros(2)
                counts.append(len(ids))
                packed.append(ids.tobytes())
                spans.append(ends.astype("<u4").tobytes())
                decoded.append(encoder.model.decode(ids.tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(packed, pa.binary()),
                 pa.array(spans, pa.binary()), pa.array(decoded, pa.string())],
                names=[id_col, "n_tokens", "ids", "ends", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), encode,
                       f"`{id_col}` {kind}, n_tokens long, ids binary, ends binary, decoded string")
