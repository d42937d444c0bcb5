"""Correlations, cohorts and the survival model."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablecraft.operators.survival import survival_probabilities
from tablecraft.plans import bookstore as B
from tablecraft.plans import listings as L
from tablecraft.plans import passengers as P
from tests.oracle import assert_same, duckdb_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(L.listings_correlations, L.LISTINGS_CORRELATIONS_SQL),
                                      (B.customer_cohort_retention, B.CUSTOMER_COHORT_RETENTION_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duckdb_views(f"{data_root}/{folder}"), sql)


def test_cohorts_add_up(spark, sf01):
    rows = B.customer_cohort_retention(spark, sf01).collect()
    first = [r for r in rows if r.months_later == 0]
    used = spark.read.parquet(f"{sf01}/book_purchases.parquet").where("sale_date is not null").agg(F.countDistinct("customer_id")).first()[0]
    assert all(r.retention == 1 for r in first) and sum(r.cohort_size for r in first) == used


def test_survival_beats_the_constant_rate(spark, data_root):
    data = f"{data_root}/sf0.1"
    found = P.survival_prediction(spark, data).toPandas()
    rate = P.passengers(spark, data).where("passenger_id % 5 != 0").agg(F.avg("survived")).first()[0]
    loss = lambda p: -np.log(np.where(found["survived"] == 1, p, 1 - p)).mean()
    assert len(found) == P.passengers(spark, data).where("passenger_id % 5 = 0").count()
    assert loss(found["probability"]) < 0.9 * loss(rate)


def test_survival_without_leaks_gaps_or_variety(spark, odd):
    rows = P.passengers(spark, odd)
    known, asked = rows.where("passenger_id % 5 != 0"), rows.where("passenger_id % 5 = 0")
    column = lambda df: [r[0] for r in df.orderBy("passenger_id").select("probability").collect()]
    found = column(survival_probabilities(known, asked))
    assert all(p is not None and 0 <= p <= 1 for p in found)
    assert column(survival_probabilities(known, asked.withColumn("survived", 1 - F.col("survived")))) == pytest.approx(found)
    unknown = asked.select("passenger_id", "survived", *(F.lit(None).cast(t).alias(c) for c, t in asked.dtypes[2:]))
    assert all(0 < p < 1 for p in column(survival_probabilities(known, unknown)))
    assert set(column(survival_probabilities(known.where("survived = 1"), asked))) == {1.0}
    assert set(column(survival_probabilities(known.where("false"), asked))) == {0.5}
