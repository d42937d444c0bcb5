"""Tables kept up to date by a stream: the current listings, sales per hour, and shop visits.

A batch writes below its own number, from what earlier batches wrote, so a batch that is
run again after a failure replaces its own output and nothing is counted twice. The
checkpoint sees to it that a restart goes on with the next rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.streaming.ingest import POLL

# What a change carries of a listing.
LISTING_VALUES = ("name", "neighbourhood_group", "room_type", "price", "minimum_nights", "availability_365")
STATE_COLUMNS = ("id", "host_id", "version", "change_id", "deleted", "ever_deleted", *LISTING_VALUES)
# Listings and visits are kept in so many parts by key; a batch rewrites only those that it changes.
PARTS = 64
# A longer pause between two transactions of a user ends a visit. The slots of an hour are no longer than it.
VISIT_PAUSE, SLOT_MINUTES = "INTERVAL 30 MINUTES", 30
VISIT_COLUMNS = ("user_id", "visit_start", "visit_end", "transactions", "revenue")
VISIT_DDL = "user_id BIGINT, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, transactions BIGINT, revenue DECIMAL(38,2)"


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], root: str, trigger: dict | None) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**(trigger or POLL)).start())


def _merged(states: DataFrame, *dealt: str) -> DataFrame:
    """One state per id: the latest change's values, and the first host unless it was deleted since.

    States that are already dealt out by columns that follow from the id are merged where they are.
    """
    latest = F.max(F.struct("version", "change_id", "deleted", *LISTING_VALUES)).alias("latest")
    found = states.groupBy(*dealt, "id").agg(latest, F.max("host_id").alias("host_id"), F.max("ever_deleted").alias("ever_deleted"))
    return (found.select(*dealt, "id", F.when(~F.col("ever_deleted"), F.col("host_id")).alias("host_id"), "latest.*", "ever_deleted")
            .select(*STATE_COLUMNS, *dealt))


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def _write_parts(states: DataFrame, folder: str, batch_id: int) -> None:
    """Write states in parts by their first column."""
    _write_dealt(states.withColumn("part", _part(states.columns[0])).repartition("part"), folder, batch_id)


def _write_dealt(states: DataFrame, folder: str, batch_id: int) -> None:
    states.write.mode("overwrite").partitionBy("part").parquet(f"{folder}/batch={batch_id}")


def _merged_parts(states: DataFrame) -> DataFrame:
    """Merged listing states, dealt out by part: one shuffle serves merging and writing.

    With more shuffle partitions than parts, each part is merged in several slices.
    """
    slices = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTS + 1
    dealt = (states.withColumn("part", _part("id")).withColumn("slice", F.pmod(F.hash("id"), F.lit(slices)))
             .repartition("part", "slice"))
    return _merged(dealt, "part", "slice").drop("slice")


def _states(table: DataFrame, columns: Sequence[str], before: int | None = None, parts: list[int] | None = None) -> DataFrame:
    """The newest state of every part, or of ``parts``, written before a batch."""
    if before is not None:
        table = table.where(F.col("batch") < before)
    newest = dict(map(tuple, table.groupBy("part").agg(F.max("batch")).collect()))
    files = [(F.col("part") == p) & (F.col("batch") == b) for p, b in newest.items() if parts is None or p in parts]
    return table.where(reduce(Column.__or__, files, F.lit(False))).select(*columns)


def create_current_listings(listings: DataFrame, root: str) -> None:
    """Start the table from raw listing rows: the last arrived row of each id."""
    order = ("arrived_at", "price", "host_id", "name", "neighbourhood_group", "room_type", "minimum_nights", "availability_365")
    last = listings.groupBy("id").agg(F.max(F.struct(*order)).alias("last")).select("id", "last.*")
    none = F.lit(None).cast("long")
    _write_parts(last.select("id", "host_id", none.alias("version"), none.alias("change_id"), F.lit(False).alias("deleted"),
                             F.lit(False).alias("ever_deleted"), *LISTING_VALUES), f"{root}/listings", -1)


def start_listing_merge(changes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge a stream of committed changes into the table below ``root``.

    Inserts and updates replace a listing's values, deletes remove it, other actions do
    nothing. Every listing remembers the last change applied, deleted ones too, so changes
    take effect in the order of version and change id however they are cut into batches.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        deleted = F.col("action") == "delete"
        new = _merged(batch.where(F.col("action").isin("insert", "update", "delete"))
                      .select("id", F.lit(None).cast("long").alias("host_id"), "version", "change_id",
                              deleted.alias("deleted"), deleted.alias("ever_deleted"), *LISTING_VALUES)).persist()
        parts = [r[0] for r in new.select(_part("id")).distinct().collect()]
        if parts:
            old = _states(batch.sparkSession.read.parquet(f"{root}/listings"), STATE_COLUMNS, batch_id, parts)
            _write_dealt(_merged_parts(old.unionByName(new)), f"{root}/listings", batch_id)
        new.unpersist()

    return _start(changes, merge, root, trigger)


def current_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listings in the table, each with the version of the last change applied to it."""
    return (_states(spark.read.parquet(f"{root}/listings"), STATE_COLUMNS).where(~F.col("deleted"))
            .select("id", "host_id", *LISTING_VALUES, F.col("version").alias("last_version")))


def start_hourly_sales(transactions: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep transactions, exact buyers and revenue of every hour up to date.

    A batch adds one row per hour and buyer and recomputes the hours it touches from all rows
    of those hours. No hour is ever closed, so a transaction may be late by any time.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.to_date("ts").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("ts"))
        amount = F.col("quantity") * F.col("price")
        (batch.groupBy(hour.alias("hour_start"), "user_id")
         .agg(F.count("*").alias("transactions"), F.sum(amount).cast("decimal(38,2)").alias("revenue"))
         .withColumn("day", F.to_date("hour_start"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{root}/buyers/batch={batch_id}"))
        buyers = spark.read.parquet(f"{root}/buyers").where(F.col("batch") <= batch_id)
        touched = buyers.where(F.col("batch") == batch_id)
        days = [r[0] for r in touched.select("day").distinct().collect()]
        hours = touched.select("hour_start").distinct()
        (buyers.where(F.col("day").isin(days)).join(hours, "hour_start", "left_semi")
         .groupBy("hour_start", "user_id").agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
         .groupBy("hour_start").agg(F.sum("transactions").alias("transactions"), F.count("*").alias("buyers"),
                                    F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
         .write.mode("overwrite").parquet(f"{root}/hours/batch={batch_id}"))

    return _start(transactions, add, root, trigger)


def hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """The latest figures of every hour with transactions."""
    latest = F.max(F.struct("batch", "transactions", "buyers", "revenue")).alias("latest")
    return (spark.read.parquet(f"{root}/hours").groupBy("hour_start").agg(latest)
            .select("hour_start", "latest.transactions", "latest.buyers", "latest.revenue"))


def _joined_visits(pieces: DataFrame) -> DataFrame:
    """Join each user's pieces of visits that no longer pause lies between."""
    along = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    last_end = F.max("visit_end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("visit_start") <= last_end + F.expr(VISIT_PAUSE), 0).otherwise(1)
    number = F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pieces.withColumn("opens", opens).withColumn("visit", number).groupBy("user_id", "visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                 F.sum("transactions").alias("transactions"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .select(*VISIT_COLUMNS))


def start_shop_visits(transactions: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Group each user's transactions into visits, which a pause of over 30 minutes ends.

    Transactions of one half hour always belong together, so a batch is first reduced to one
    piece per user and half hour. The pieces are then joined with the visits known so far; a
    late one can lengthen a visit or join two. So a user never has more than 48 rows a day to
    put in order, however many transactions they make.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        slot = F.floor(F.minute("ts") / SLOT_MINUTES)
        pieces = (batch.groupBy("user_id", F.to_date("ts"), F.hour("ts"), slot)
                  .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("transactions"),
                       F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue"))
                  .select(*VISIT_COLUMNS).persist())
        parts = [r[0] for r in pieces.select(_part("user_id")).distinct().collect()]
        if parts:
            known = _states(_visits(batch.sparkSession, root), VISIT_COLUMNS, batch_id, parts)
            _write_parts(_joined_visits(known.unionByName(pieces)), f"{root}/visits", batch_id)
        pieces.unpersist()

    # The first batch reads the empty table.
    _write_parts(transactions.sparkSession.createDataFrame([], VISIT_DDL), f"{root}/visits", -1)
    return _start(transactions, add, root, trigger)


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{VISIT_DDL}, batch INT, part INT").parquet(f"{root}/visits")


def shop_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits known so far."""
    return _states(_visits(spark, root), VISIT_COLUMNS)
