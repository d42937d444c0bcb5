"""Volume repricing applied as purchases arrive, with per-book state.

Purchases stream in sale-id order: each micro-batch holds later sales than the one before.
A batch takes every book's price and total from the state that the batch before it wrote,
applies its own sales with the set-based rule of ``operators.maintenance`` and writes the
next state below its own number. A batch that runs again replaces its output, and the
checkpoint makes a restart continue with the next sale. However many sales a book has in a
batch, they are counted where they lie and never gathered.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.operators.maintenance import apply_sales
from tablecraft.streaming.ingest import POLL

STATE = "book_id bigint, price decimal(10,2), total bigint, rises bigint, refused_sales bigint"


def _state(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The state after the last batch, or after the last one before ``before``."""
    try:
        states = spark.read.parquet(f"{root}/prices")
    except AnalysisException:  # no batch has ended yet
        return spark.createDataFrame([], STATE)
    if before is not None:
        states = states.where(F.col("batch") < before)
    last = states.agg(F.max("batch")).first()[0]
    return states.where(F.col("batch") == F.lit(last)).drop("batch")


def start_reprice(spark: SparkSession, purchases_stream: DataFrame, books: DataFrame, root: str,
                  trigger: dict | None = None, threshold: int = 10, factor: Decimal = Decimal("1.10")) -> StreamingQuery:
    """Start the repricing stream, whose state goes below ``root``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        known = _state(batch.sparkSession, root, batch_id).withColumnRenamed("price", "now")
        counts = ("total", "rises", "refused_sales")
        earlier = books.select("book_id", "price").join(known.withColumn("known", F.lit(True)), "book_id", "left").select(
            "book_id", F.when(F.col("known"), F.col("now")).otherwise(F.col("price")).alias("price"),
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), F.col("known").isNotNull().alias("known"))
        new = apply_sales(earlier.select("book_id", "price", "total"), batch, threshold, factor)
        both = new.join(earlier.select("book_id", F.col("rises").alias("r"), F.col("refused_sales").alias("f"), "known"), "book_id")
        (both.where(F.col("known") | (F.col("sales") > 0))
         .select("book_id", "price", "total", (F.col("rises") + F.col("r")).alias("rises"),
                 (F.col("refused_sales") + F.col("f")).alias("refused_sales"))
         .write.mode("overwrite").parquet(f"{root}/prices/batch={batch_id}"))

    return (purchases_stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**(trigger or POLL)).start())


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price, rises and refused sales of every known book that had a sale."""
    return _state(spark, root).select("book_id", "price", "rises", "refused_sales")
