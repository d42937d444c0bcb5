import hashlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tablecraft.llm.piece_spans import CharacterMap, PieceEncoder, encode_pieces
from tablecraft.llm.queries import piece_encodings, tokenizer_path
from tests.llm.conftest import TEXTS


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def test_whole_table(spark, sf01, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    for row in piece_encodings(spark, sf01).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_odd_rows_and_spans(odd_docs, no_docs, library):
    path = tokenizer_path("piece_bpe_32k.model")
    assert encode_pieces(no_docs, path).count() == 0
    texts = sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    found = sorted((r.doc_id or 0, r.decoded, r.ids, r.ends) for r in encode_pieces(odd_docs, path).collect())
    assert [f[1] for f in found] == [t.replace("▁", " ") for _, t in texts]
    for (_, text), (_, _, ids, ends) in zip(texts, found):
        ids, ends = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4")
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert len(ids) == len(ends) and ends[-1] == len(text.encode()) and (np.diff(ends.astype(int)) >= 0).all()
        source = text.encode()
        for i, start, end in zip(ids[1:-1].tolist(), ends, ends[1:]):
            piece = library.id_to_piece(i).replace("▁", " ").encode()
            if not library.is_byte(i) and "▁" not in text:
                assert source[start:end] in (piece, piece[1:])


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
def test_character_map_matches_the_library(rule, trim):
    """A model with a full character map: longest prefixes, removed and merged spaces."""
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False,
                                                       escape_whitespaces=False, remove_extra_whitespaces=trim)
    encoder = PieceEncoder.__new__(PieceEncoder)
    encoder.rules = sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec
    encoder.map, encoder.suffix = CharacterMap(encoder.rules.precompiled_charsmap), False
    for text in [*filter(None, TEXTS), "ＡＢＣ  ①②  が 　ﬃ", "é \t x  "]:
        normal, origin = encoder.normalise(text)
        assert normal.decode() == normaliser.normalize(text)
        assert len(origin) == len(normal) + 1 and (np.diff(origin) >= 0).all()
