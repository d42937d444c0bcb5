import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tablecraft.llm.exact_dedup import mark_copies
from tablecraft.llm.queries import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        left = True
        for i in ids:
            kept = i == keep and left
            left = left and not kept
            out[i, keep, len(ids), kept, digest] += 1
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_odd_rows(spark, odd_docs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = Counter(map(tuple, mark_copies(odd_docs).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == expected([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_group_over_many_partitions(spark):
    """One text holds most rows, so its run covers whole partitions."""
    docs = spark.range(5000).selectExpr("5000 - id doc_id", "if(id % 10 = 0, concat('other ', id), 'the  same text') text")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = Counter(map(tuple, mark_copies(docs).collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found == expected(map(tuple, docs.collect()))


def test_carries_columns_and_replaces_clashing_ones(odd_docs):
    found = mark_copies(odd_docs, carry=odd_docs.columns)
    assert found.columns == ["doc_id", "text", "lang", "score", "keep_id", "group_size", "kept", "text_sha256"]
    assert found.where("kept").count() == len(expected([(r.doc_id, r.text) for r in odd_docs.collect()]).keys()
                                              & {k for k in expected([(r.doc_id, r.text) for r in odd_docs.collect()]) if k[3]})


def test_empty_table(no_docs):
    assert mark_copies(no_docs).count() == 0


def test_whole_table(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, exact_copies(spark, sf01).collect())) == expected(map(tuple, rows))
