"""Tables kept by streams equal one pass over all rows, however these are cut into batches."""

import datetime as dt

import pytest
from tablecraft.streaming.current import (
    PARTS, _merged_parts,
)


@pytest.mark.parametrize("partitions", [8, 3 * PARTS])
def test_listings_are_merged_where_they_are_written(spark, partitions):
    # Made-up states: each listing as it was, and every third one changed since.
    was = spark.range(3000).selectExpr("id", "id + 1 host_id", "cast(null as long) version", "cast(null as long) change_id", "false deleted",
                                       "false ever_deleted", "'old' name", "'b' neighbourhood_group", "'r' room_type", "5 price",
                                       "1 minimum_nights", "2 availability_365")
    changed = was.where("id % 3 = 0").selectExpr("id", "cast(null as long) host_id", "7L version", "id change_id", "deleted", "ever_deleted",
                                                 "'new' name", *was.columns[7:])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        merged = _merged_parts(was.unionByName(changed))
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        rows = merged.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert {(r.id, r.host_id, r.name, r.version) for r in rows} == {
        (i, i + 1, *(("old", None) if i % 3 else ("new", 7))) for i in range(3000)} and len(rows) == 3000
    assert {r.part for r in rows} == set(range(PARTS))
