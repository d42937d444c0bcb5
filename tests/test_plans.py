"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from tablecraft.plans import listings as L
from tablecraft.plans import shop as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    """Show scan filters and schemas in full rather than cut at 100 characters."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(L.listings_compound_filter(spark, sf01))
    assert "PushedFilters: [" in plan and "GreaterThan(price,100)" in plan
    assert "In(neighbourhood_group, [Brooklyn,Manhattan])" in plan
    assert "ReadSchema: struct<neighbourhood_group:string,price:int,minimum_nights:int," in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_top_products_broadcast_only_the_top_k(spark, sf01):
    plan = _plan(S.top_product_transactions(spark, sf01))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject(limit=5" in plan


def test_dedupe_aggregates_partially_before_the_shuffle(spark, sf01):
    plan = _plan(L.listings_dedupe_first(spark, sf01))
    assert "partial_min" in plan
    assert "Window" not in plan
