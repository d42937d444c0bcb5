"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_COLUMNS = (
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
    "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
    "reviews_per_month", "calculated_host_listings_count", "availability_365",
)

# The declared listing schema used by the typed readers and warehouse tables.
LISTING_DDL = (
    "id BIGINT, name STRING, host_id BIGINT, host_name STRING, neighbourhood_group STRING, "
    "neighbourhood STRING, latitude DOUBLE, longitude DOUBLE, room_type STRING, price INT, "
    "minimum_nights INT, number_of_reviews INT, last_review STRING, reviews_per_month DOUBLE, "
    "calculated_host_listings_count INT, availability_365 INT"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings_raw")
