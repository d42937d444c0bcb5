import hashlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecraft.llm.alignment import align_tokens, gallop
from tablecraft.llm.packing import byte_symbols
from tablecraft.llm.queries import token_alignments, tokenizer_path

RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def expected(rows):
    """Every row's result, by comparing the byte ranges of all tokens; rows are (id, text)."""
    first, second = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor()
    first.encode_special_tokens = True
    second.load(tokenizer_path("piece_bpe_32k.model"))
    symbols = byte_symbols()
    aligned, documents = [], Counter()
    for _, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            aligned.append(([], [], [], ""))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]).tolist(), np.cumsum([len(t) for t in bytes_b]).tolist()
        links, j = [], 0
        for i, (start, end) in enumerate(zip([0, *ends_a], ends_a)):
            while ends_b[j] <= start:
                j += 1
            at = j
            while at < len(b) and (ends_b[at - 1] if at else 0) < end:
                links.append((a[i], b[at]))
                at += 1
        cuts, groups, i, j = sorted(set(ends_a) & set(ends_b)), [], 0, 0
        for cut in cuts:
            last_a, last_b = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
            groups.append(",".join(map(str, a[i:last_a])) + "|" + ",".join(map(str, b[j:last_b])))
            i, j = last_a, last_b
        aligned.append((a, b, links, ";".join(groups)))
        documents.update(set(links))
    highest = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    return Counter((row[0], len(a), len(b), groups.count("|"), len(links), sum(documents[p] == highest[p[0]] for p in links),
                    sum(documents[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                   for row, (a, b, links, groups) in zip(rows, aligned))


def test_whole_table(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    found = token_alignments(spark, sf01)
    assert found.columns == ["doc_id", *RESULTS]
    assert Counter(map(tuple, found.collect())) == expected(rows)


def test_odd_rows_and_pairs_that_no_task_holds(odd_docs, no_docs):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    for held in (0, 5, 1000):
        assert Counter(map(tuple, align_tokens(odd_docs, *files, frequent_pairs=held).collect())) == expected(rows)
    assert align_tokens(no_docs, *files).count() == 0


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_galloping_counts_smaller_numbers(values, among):
    values, among = np.array(sorted(values), np.int64), np.array(sorted(among), np.int64)
    assert gallop(values, among).tolist() == np.searchsorted(among, values).tolist()
