import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.llm.quality_sampling import buckets_of, resample
from tablecraft.llm.queries import quality_sample


def test_weights_and_sample_size(odd_docs, no_docs):
    docs = odd_docs.withColumn("good", F.col("lang") == "en")
    rows = docs.collect()
    every = Counter(b for r in rows for b in buckets_of(r.text or "").tolist())
    good = Counter(b for r in rows if r.good for b in buckets_of(r.text or "").tolist())
    n, m = sum(every.values()) + 10_000, sum(good.values()) + 10_000
    weigh = lambda t: sum(math.log((good[b] + 1) / m) - math.log((every[b] + 1) / n) for b in buckets_of(t or "").tolist())
    found = resample(docs, 0.5, "good").collect()
    assert np.allclose(sorted(r.log_weight for r in found), sorted(weigh(r.text) for r in rows))
    assert sum(r.selected for r in found) == round(len(rows) / 2)
    assert min(r.noisy_weight for r in found if r.selected) >= max(r.noisy_weight for r in found if not r.selected)
    assert resample(no_docs.withColumn("good", F.lit(True)), 0.5, "good").count() == 0


def test_prefers_good_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    found = quality_sample(spark, sf01).collect()
    assert len(found) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    share = {k: np.mean([r.selected for r in found if labels.get(r.doc_id) == k]) for k in (0, 1)}
    assert share[1] > share[0] + 0.3


def test_whole_query(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").collect()
    good = {r.doc_id for r in labels if r.quality == 1 and not r.toxic}
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    seen = {r.doc_id: Counter(buckets_of(r.text or "").tolist()) for r in rows}
    counts = [np.ones(10_000), np.ones(10_000)]
    for doc_id, buckets in seen.items():
        for bucket, n in buckets.items():
            counts[1][bucket] += n
            counts[0][bucket] += n * (doc_id in good)
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    found = {r.doc_id: r for r in quality_sample(spark, sf01).collect()}
    for doc_id, buckets in seen.items():
        assert found[doc_id].log_weight == pytest.approx(sum(n * ratio[b] for b, n in buckets.items()), abs=1e-6)
    best = sorted(found, key=lambda i: (-found[i].noisy_weight, i))[:round(len(rows) * len(good) / len(labels))]
    assert {i for i, r in found.items() if r.selected} == set(best)
