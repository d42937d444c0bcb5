import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tablecraft.llm import repeated_passages as passages
from tablecraft.llm.queries import repeated_passages
from tablecraft.llm.repeated_passages import remove_repeats


def expected(rows):
    """Look every string of 100 bytes up among all that start earlier."""
    seen, done, out = set(), {}, Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        if (doc_id, data) not in done:
            gone = np.zeros(len(data), bool)
            for i in range(len(data) - 99):
                part = data[i:i + 100]
                if part in seen:
                    gone[i:i + 100] = True
                seen.add(part)
            runs = int(np.diff(np.r_[0, gone.astype(int)]).clip(0).sum())
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            done[doc_id, data] = doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()
        out[done[doc_id, data]] += 1
    return out


def found(rows):
    return Counter((r[0], r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows.collect())


def test_whole_table(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, repeated_passages(spark, sf01).collect())) == expected(rows)


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is null or doc_id != 3 or text = 'a  b'")
    assert found(remove_repeats(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert remove_repeats(no_docs).count() == 0


def test_periodic_and_shifted_passages(spark):
    rng = np.random.default_rng(4)
    letters = lambda n: "".join(rng.choice(list("abcdefgh é"), n))
    passage = letters(300)
    texts = [letters(rng.integers(0, 150)) + passage[a:a + rng.integers(90, 200)] + letters(rng.integers(0, 150))
             for a in rng.integers(0, 100, 60)]
    texts += ["ab" * 200, "ab" * 60, "x" * 99, "x" * 100, "x" * 101, passage * 3, "y" * 100]
    docs = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    assert found(remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(6))) == expected(docs)


def test_repeated_long_rows_count_once(spark):
    text = "".join(np.random.default_rng(5).choice(list("abcdefgh "), 400))
    docs = [(1, text), (1, text), (2, text[100:300]), (2, text[100:300]), (3, text[:250] + "z" * 150), (3, text[:250] + "z" * 150)]
    for parts in (1, 6):
        assert found(remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(parts))) == expected(docs)


def test_common_line_does_not_fill_one_bucket(spark, monkeypatch):
    rng = np.random.default_rng(6)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    line = letters(95)
    docs = [(i, letters(120) + line + letters(120)) for i in range(2000)]
    docs += [(2000 + i, docs[i][1][60:300]) for i in range(50)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert found(remove_repeats(table)) == expected(docs)

    batch = pa.RecordBatch.from_pydict({"id": [d[0] for d in docs], "text": [d[1] for d in docs]})
    dealt = pa.Table.from_batches(passages._stretches([batch]))
    assert np.unique(dealt["bucket"].to_numpy(), return_counts=True)[1].max() <= 3  # one row for each slice of the batch
