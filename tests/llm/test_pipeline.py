from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablecraft.llm.queries import tokenizer_path


def test_stages_keep_columns_and_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), "test")
        assert docs.columns == columns
        assert docs.count() >= 0.85 * before, name
    assert docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    assert docs.where("text rlike 'token = \"[0-9a-f]{32}'").isEmpty()


def test_run(spark, sf01, odd):
    for folder in (sf01, odd):
        found = corpus_pipeline.run(spark, folder)
        assert found.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
        assert found.select("doc_id").distinct().count() > 700
        assert found.where("ids is null or length(ids) != 4 * length").isEmpty()


def test_sequences_hold_the_texts(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    sequences = defaultdict(bytes)
    for row in sorted(corpus_pipeline.packed(spark, docs, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    found = Counter(i for s in sequences.values() for i in np.frombuffer(s, "<u4").tolist())
    wanted = Counter(i for r in docs.collect() for i in [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
    assert found == wanted


def test_columns_named_like_results_and_empty_tables(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").drop("n_chars").limit(300)
    names = ["score", "accepted", "lang_pred", "kept", "keep_id", "group_size", "text_sha256", "secrets", "redacted", "component_id"]
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names)).persist()
    left, empty = docs, docs.where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, sf01), "test")
        empty = corpus_pipeline.stored(stage(spark, empty, sf01), "test")
        assert left.columns == docs.columns and empty.columns == docs.columns
    assert left.count() > 200 and empty.count() == 0
    assert all(left.where(F.col(name) != F.concat(F.lit(f"{name} "), "doc_id")).isEmpty() for name in names)
    assert corpus_pipeline.packed(spark, empty, sf01).count() == 0
