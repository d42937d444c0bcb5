"""Listings by where they are: prices nearby, and hosts with several listings in one building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.nearby import nearest_rows, neighbour_groups, valid_position
from tablecraft.sources.tables import listings_raw

COMPARABLES = 10
SAME_BUILDING_METRES = 50


def listings_nearest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price beside the mean price of the ten nearest listings of its room type.

    A listing counts with its first row that has a price and a valid position. A listing far
    from all others is compared with those that are nearest, however far that is.
    """
    placed = listings_raw(spark, data_dir).where((F.col("price") > 0) & valid_position(F.col("latitude"), F.col("longitude")))
    # NULL sorts after every value: a flag before each nullable column.
    order = F.struct(F.col("arrived_at").isNull(), "arrived_at", "price", "latitude", "longitude",
                     F.col("room_type").isNull(), "room_type")
    row = F.struct("room_type", "price", "latitude", "longitude")
    listings = placed.groupBy("id").agg(F.min_by(row, order).alias("row")).select("id", "row.*")
    found = nearest_rows(listings, COMPARABLES, "id", "room_type", "price")
    count = F.size("near").cast("long")
    total = F.aggregate("near", F.lit(0).cast("long"), lambda total, n: total + n["value"])
    return found.select("id", "room_type", "price", count.alias("comparables"),
                        F.when(count > 0, total / count).alias("nearby_price"),
                        F.when(count > 0, F.element_at("near", -1)["metres"]).alias("farthest_metres"))


def host_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's listings grouped by building: chains of listings at most 50 metres apart.

    Large groups point to hotels that are run as private rentals.
    """
    placed = listings_raw(spark, data_dir).where(valid_position(F.col("latitude"), F.col("longitude")))
    return neighbour_groups(placed.select("host_id", "id", "latitude", "longitude"), SAME_BUILDING_METRES, "host_id", "id")
