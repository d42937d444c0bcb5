import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tablecraft.operators.components import connected_components
from tablecraft.llm.near_dedup import SLOT_SHIFT, _group, _sets, _slot_counts, frequent_shingles, link_similar, marked, may_be_similar, shingle_sets, shingles, signatures, sketch
from tablecraft.llm.queries import similar_documents


def plain_set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def expected(rows):
    """Compare every pair of documents and follow the links."""
    sets = [plain_set(t) for _, t in rows]
    leader = list(range(len(rows)))

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            small, large = sorted((len(a), len(sets[j])))
            if small and 100 * small >= 75 * large:
                common = len(a & sets[j])
                if 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                    leader[find(i)] = find(j)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[find(i)] = min(names.get(find(i), doc_id), doc_id)
    return Counter((r[0], len(s), names.get(find(i))) for i, (r, s) in enumerate(zip(rows, sets)))


def test_whole_table(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, similar_documents(spark, sf01).collect())) == expected(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert Counter(map(tuple, link_similar(odd_docs).collect())) == expected(rows)
    assert link_similar(no_docs).count() == 0


def test_chains_and_common_lines(spark):
    """Near copies that link only through others, unrelated texts with one long common
    line, and texts made mostly of common lines."""
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 10**6, n)]
    line, texts = word(30), []
    for _ in range(12):
        base = word(80)
        for _ in range(8):
            base = base[:]
            base[rng.integers(80)] = "changed" + str(rng.integers(1000))
            texts.append(base)
    texts += [line + word(60) for _ in range(90)] + [line + word(3) for _ in range(90)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, link_similar(docs).collect())) == expected(rows)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 16, 63, 64, 65, 300, 2000])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(30):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        # Drop and add as many shingles as the threshold allows.
        change = len(a) * 25 // 175
        b = np.unique(np.r_[a[change:], rng.integers(0, 2**63, change).astype(np.uint64)])
        c = np.unique(np.r_[a, rng.integers(0, 2**63, len(a) // 3).astype(np.uint64)])
        frequent = marked(rng.choice(a, len(a) // 4, replace=False))
        for other in (b, c):
            assert np.intersect1d(signatures(a, frequent), signatures(other, frequent)).size
            assert may_be_similar(sketch(a), sketch(other), len(a) + len(other))
    if size > 60:
        other = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        assert not may_be_similar(sketch(a), sketch(other), len(a) + len(other))


def test_nodes_are_listed_once_for_each_first_node():
    # Three signatures have node 5 first; the last one joins it with node 9 only.
    signed = np.array([(1, 5), (1, 6), (1, 7), (2, 5), (2, 6), (2, 8), (3, 5), (3, 9), (4, 6)]).T
    batches = _group(iter([pa.RecordBatch.from_arrays([pa.array(c) for c in signed], names=["signature", "node"])]))
    rows = {tuple(r.values()) for b in batches for r in b.to_pylist()}
    assert rows == {(5, n, True) for n in (5, 6, 7, 8)} | {(5, 5, False), (5, 9, False)}


def test_components(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(path, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_words():
    assert len(shingles("A b c d e")) == 1 == len(np.union1d(shingles("a\tb c  d E"), shingles("A b c d e")))
    assert len(shingles("É b")) == 1 and shingles("É b") != shingles("é b")


def test_words_of_any_length_and_place():
    # Rows that only this test uses: words around the lengths at which hashing changes.
    texts = [None, "", " \t", *("x" * n + "y" for n in range(70)), "a b c d e f " * 3, "  lead trail\n", "é" * 40, "end"]
    together = shingle_sets(pa.array(texts))
    assert [s.tolist() for s in together] == [shingles(t).tolist() for t in texts]
    assert [s.tolist() for s in shingle_sets(pa.array(texts).slice(5, 60))] == [s.tolist() for s in together[5:65]]
    assert len({s[0] for s in together if len(s) == 1}) == 73 and len(together[73]) == 6


def test_frequent_shingles_are_counted_in_all_documents(spark):
    # Made-up texts of one shingle each: of 40,000 documents, six or five share one.
    texts = [f"shared by six {i} documents" for i in range(100)] * 6 + [f"shared by five {i} documents" for i in range(100)] * 5
    texts += [f"only once here {i} x" for i in range(40_000 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "_id long, _text string").repartition(7)
    frequent = frequent_shingles(docs)
    assert all(frequent[shingles(t)[0] >> SLOT_SHIFT] for t in texts[:100])
    assert not any(frequent[shingles(t)[0] >> SLOT_SHIFT] for t in texts[600:700])
    assert frequent.sum() == 100


def test_counts_of_one_task_run_over_without_loss():
    texts = pa.array(["one line that very many documents share"] * 70_000 + ["and five words more here"])
    total = Counter()
    for part in _slot_counts(iter([pa.record_batch([texts], ["_text"])])):
        data = zstandard.decompress(part["counts"][0].as_py())
        counts = np.frombuffer(data, f"u{len(data) // (1 << 16)}")
        for slot in np.flatnonzero(counts).tolist():
            total[part["block"][0].as_py() << 16 | slot] += int(counts[slot])
    want = Counter({int(s >> SLOT_SHIFT): 70_000 for s in shingles(texts[0].as_py())})
    want[int(shingles(texts[-1].as_py())[0] >> SLOT_SHIFT)] += 1
    assert total == want


def test_hashing_takes_little_memory():
    rng = np.random.default_rng(6)
    texts = pa.array([" ".join(map(str, rng.integers(0, 10_000, 600))) for _ in range(2000)])
    rows = pa.record_batch([texts, pa.array(range(2000))], ["_text", "_id"])
    for step, megabytes in ((_slot_counts, 50), (_sets, 15)):
        tracemalloc.start()
        for _ in step(iter([rows])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < megabytes << 20
