"""Listing table history from ``listing_changes``: contents as of a commit version or a
time, the change feed between two versions, and the market after every commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.history import as_of_time, as_of_version, change_feed, group_history
from tablecraft.sources.tables import read_table

VALUE_COLUMNS = ("name", "neighbourhood_group", "room_type", "price", "minimum_nights", "availability_365")


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "listing_changes")


def listings_as_of_version(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Listing contents as of commit version ``n``."""
    return as_of_version(_changes(spark, data_dir), "id", VALUE_COLUMNS, n)


def listings_as_of_time(spark: SparkSession, data_dir: str, t: str = "2020-11-15 00:00:00") -> DataFrame:
    """Listing contents as they stood at the zone-less time ``t``."""
    return as_of_time(_changes(spark, data_dir), "id", VALUE_COLUMNS, F.lit(t).cast("timestamp_ntz"))


def listings_change_feed(spark: SparkSession, data_dir: str, a: int = 50, b: int = 150) -> DataFrame:
    """Row changes between versions ``a`` and ``b``; ``a = 0`` gives every row as an insert."""
    return change_feed(_changes(spark, data_dir), "id", VALUE_COLUMNS, a, b)


def _state_sql(cond: str) -> str:
    return f"""
SELECT id, name, neighbourhood_group, room_type, price, minimum_nights, availability_365, version FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM listing_changes WHERE {cond})
WHERE rn = 1 AND action <> 'delete'
"""


LISTINGS_AS_OF_VERSION_SQL = _state_sql("version <= 100")
LISTINGS_AS_OF_TIME_SQL = _state_sql("committed_at <= TIMESTAMP '2020-11-15 00:00:00'")

LISTINGS_CHANGE_FEED_SQL = f"""
WITH a AS ({_state_sql('version <= 50')}), b AS ({_state_sql('version <= 150')})
SELECT coalesce(b.id, a.id) AS id,
  CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  CASE WHEN b.id IS NULL THEN a.name ELSE b.name END AS name,
  CASE WHEN b.id IS NULL THEN a.neighbourhood_group ELSE b.neighbourhood_group END AS neighbourhood_group,
  CASE WHEN b.id IS NULL THEN a.room_type ELSE b.room_type END AS room_type,
  CASE WHEN b.id IS NULL THEN a.price ELSE b.price END AS price,
  CASE WHEN b.id IS NULL THEN a.minimum_nights ELSE b.minimum_nights END AS minimum_nights,
  CASE WHEN b.id IS NULL THEN a.availability_365 ELSE b.availability_365 END AS availability_365
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.neighbourhood_group IS DISTINCT FROM b.neighbourhood_group
   OR a.room_type IS DISTINCT FROM b.room_type OR a.price IS DISTINCT FROM b.price
   OR a.minimum_nights IS DISTINCT FROM b.minimum_nights OR a.availability_365 IS DISTINCT FROM b.availability_365
"""


def borough_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of listings and their mean price in each borough after every commit, to
    follow how the market developed."""
    return group_history(_changes(spark, data_dir), "id", "neighbourhood_group", "price") \
        .withColumnsRenamed({"keys": "listings", "mean": "avg_price"})


BOROUGH_MARKET_HISTORY_SQL = """
WITH last AS (
  SELECT * FROM listing_changes
  QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY change_id DESC) = 1),
commits AS (SELECT version, max(committed_at) AS committed_at FROM listing_changes GROUP BY version)
SELECT c.version, neighbourhood_group, c.committed_at, count(*) AS listings, avg(price) AS avg_price
FROM commits c JOIN (
  SELECT id, version, action, neighbourhood_group, price, lead(version) OVER (PARTITION BY id ORDER BY version) AS until
  FROM last) l ON l.version <= c.version AND (until IS NULL OR c.version < until)
WHERE action <> 'delete' GROUP BY ALL
"""
