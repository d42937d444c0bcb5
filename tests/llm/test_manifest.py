import hashlib
import re
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablecraft.llm.manifest import fold, leaf_digest, prove
from tablecraft.llm.queries import manifest_proofs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return levels


def proofs(rows):
    """Every row's proof, built step by step from sorted lists; rows are (id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    trees = {lang: tree([leaf_of(r) for r in groups[lang]]) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs])
    found = {}
    for number, lang in enumerate(langs):
        for at, row in enumerate(groups[lang]):
            given = row
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                given = (*row[:4], re.sub("[A-Z]", lambda m: m[0].lower(), row[4]))
            node, siblings = leaf_of(given), ""
            for levels, place in ((trees[lang], at), (top, number)):
                for level in levels[:-1]:
                    start = place // 8 * 8
                    before, after = "".join(level[start:place]), "".join(level[place + 1:start + 8])
                    siblings, node, place = siblings + before + after, digest(before + node + after), place // 8
            found[row[0]] = (leaf_of(row), trees[lang][-1][0], top[-1][0], digest(siblings), node, node == top[-1][0])
    return found


def test_whole_table(spark, sf01):
    rows = pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "source", "lang", "n_chars", "text"]).to_pylist()
    found = {r[0]: tuple(r)[1:] for r in manifest_proofs(spark, sf01).collect()}
    assert found == proofs([tuple(r.values()) for r in rows])


def test_scattered_ids_and_groups_of_all_sizes(spark, tmp_path):
    # Made-up rows: identifiers far apart and negative, groups of 1, 8, 9 and 70 rows, more than eight groups.
    rows, sizes = [], {None: 1, "": 8, "É": 9, "z": 70} | {f"g{i}": 1 for i in range(9)}
    for lang, size in sizes.items():
        rows += [((-1) ** i * i * 7**18 + len(rows), "s" if i % 2 else None, lang, i or None, "Éa B" * i if i % 5 else None)
                 for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r[0]: tuple(r)[1:] for r in manifest_proofs(spark, str(tmp_path)).collect()} == proofs(rows)


def test_odd_rows(odd_docs, no_docs):
    leaves = odd_docs.withColumn("root", F.lit(1)).select("*", leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = prove(leaves).withColumn("ok", fold(F.col("leaf"), F.col("steps")) == F.col("root")).collect()
    assert len(found) == odd_docs.count() and {r.kept for r in found} == {"src", None}
    # Of two different rows with one identifier and group, only one has a place.
    assert [r.doc_id for r in found if not r.ok] == [3]
    assert prove(no_docs.withColumn("leaf", F.lit("x"))).count() == 0
    alone = prove(leaves.where("doc_id = 1")).first()
    assert alone.steps == [] and alone.root == alone.subroot == alone.leaf
