import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tablecraft.llm.packing import pack_pieces, place, token_pieces, word_encoder
from tablecraft.llm.queries import packed_sequences, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def check(docs, found, tokenizer):
    """Every document's tokens are there once, and every sequence is gapless."""
    wanted = defaultdict(int)
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            wanted[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    sequences = defaultdict(list)
    for row in found:
        wanted[tuple(row)[:5]] -= 1
        sequences[row.sequence_id].append((row.offset, row.length))
    assert not any(wanted.values())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    return sum(r.length for r in found) / 1024 / len(sequences) if sequences else 1


def test_whole_table(spark, sf01, tokenizer):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    assert check(docs, packed_sequences(spark, sf01).collect(), tokenizer) > 0.95


def test_odd_rows(odd_docs, no_docs, tokenizer):
    from pyspark.sql import functions as F

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for docs in (odd_docs, no_docs):
        pieces = token_pieces(docs, path).withColumn("ids", F.crc32("ids"))
        check(docs.select("doc_id", "text").collect(), pack_pieces(pieces).collect(), tokenizer)


def test_added_tokens_in_texts(tokenizer):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = word_encoder(source.read())
    mark = "<|endoftext|>"
    for text in (mark, f"one {mark} two", f"one{mark}{mark}two  {mark}\n", f" {mark} ", f"<|{mark}|> <|endoftext"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_many_packers_and_repeated_sizes(spark):
    sizes = spark.range(4000).selectExpr("id", "1 + id * id % 100 length")
    found = pack_pieces(sizes, 100, pieces_per_packer=1000).collect()
    assert len(found) == 4000
    assert len({r.sequence_id >> 40 for r in found}) == 4


def test_wrong_sizes_fail(spark):
    for size in ("0", "101", "null"):
        with pytest.raises(PythonException, match="must be between 1 and 100"):
            pack_pieces(spark.sql(f"select cast({size} as long) length"), 100).collect()


def test_places_fill_sequences():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 65, 5000)
    sequence, offset = place(sizes, 64)
    assert np.bincount(sequence, sizes).max() <= 64
    assert sizes.sum() / 64 / (sequence.max() + 1) > 0.97
