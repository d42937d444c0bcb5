"""Web-shop transaction jobs: revenue, distinct users, per-user counts, period comparison,
filters, masking, repricing and the top products by revenue.

Money stays decimal end to end; sums are exact DECIMAL(38,2).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numeric import scale_by_percent, truncate_to_int
from tablecraft.operators.joins import top_k_semi_join
from tablecraft.operators.ordering import with_positions
from tablecraft.sources.tables import read_table

TRANSACTION_COLUMNS = ("transaction_id", "user_id", "product_id", "quantity", "price", "ts")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def _revenue():
    return F.col("quantity") * F.col("price")


def _midnight(day: str):
    """A yyyy-MM-dd date as the zone-less instant of its midnight."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of quantity x price over all transactions; 0.00 when empty."""
    return transactions(spark, data_dir).agg(
        F.coalesce(F.sum(_revenue()), F.lit(Decimal("0.00"))).cast("decimal(38,2)").alias("total_revenue"))


TOTAL_REVENUE_SQL = "SELECT CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS total_revenue FROM shop_transactions"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users."""
    return transactions(spark, data_dir).agg(F.count_distinct("user_id").cast("bigint").alias("users"))


DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM shop_transactions"


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: exact rows and a HyperLogLog++ estimate of distinct users.

    The sketch is fixed-size per group, so a month of any size costs the same memory.
    """
    df = transactions(spark, data_dir).withColumn("month_start", F.trunc(F.col("ts").cast("date"), "month"))
    return df.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))


def user_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per user with the user's 1-based position in ascending id order."""
    counts = transactions(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"))
    return with_positions(counts, [F.col("user_id").asc_nulls_first()], start=1) \
        .select("user_id", "transactions", "position")


USER_TRANSACTION_COUNTS_SQL = """
SELECT user_id, count(*) AS transactions, row_number() OVER (ORDER BY user_id ASC NULLS FIRST) AS position
FROM shop_transactions GROUP BY user_id
"""


def compare_period_revenue(spark: SparkSession, data_dir: str,
                           period_1=("2024-02-01", "2024-03-02"),
                           period_2=("2024-02-16", "2024-02-21")) -> DataFrame:
    """Revenue in two periods that may overlap; ends are midnight instants, included.

    One scan with one conditional sum per period.
    """
    def within(p):
        return F.col("ts").between(_midnight(p[0]), _midnight(p[1]))

    zero = F.lit(Decimal("0.00"))
    return transactions(spark, data_dir).agg(
        F.coalesce(F.sum(F.when(within(period_1), _revenue())), zero).cast("decimal(38,2)").alias("revenue_1"),
        F.coalesce(F.sum(F.when(within(period_2), _revenue())), zero).cast("decimal(38,2)").alias("revenue_2"))


COMPARE_PERIOD_REVENUE_SQL = """
SELECT CAST(coalesce(sum(CASE WHEN ts BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-03-02' THEN quantity * price END), 0)
            AS DECIMAL(38,2)) AS revenue_1,
       CAST(coalesce(sum(CASE WHEN ts BETWEEN TIMESTAMP '2024-02-16' AND TIMESTAMP '2024-02-21' THEN quantity * price END), 0)
            AS DECIMAL(38,2)) AS revenue_2
FROM shop_transactions
"""


def transactions_of_user(spark: SparkSession, data_dir: str, user_id: int = 42) -> DataFrame:
    """All transactions of one user."""
    return transactions(spark, data_dir).filter(F.col("user_id") == user_id)


TRANSACTIONS_OF_USER_SQL = "SELECT * FROM shop_transactions WHERE user_id = 42"


def transactions_in_date_range(spark: SparkSession, data_dir: str, start: str = "2024-02-10",
                               end: str = "2024-02-20") -> DataFrame:
    """Transactions between two dates, both taken as midnight instants and included."""
    return transactions(spark, data_dir).filter(F.col("ts").between(_midnight(start), _midnight(end)))


TRANSACTIONS_IN_DATE_RANGE_SQL = """
SELECT * FROM shop_transactions WHERE ts BETWEEN TIMESTAMP '2024-02-10' AND TIMESTAMP '2024-02-20'
"""


def transactions_quantity_above_one(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """Transactions with quantity above ``threshold``."""
    return transactions(spark, data_dir).filter(F.col("quantity") > threshold)


TRANSACTIONS_QUANTITY_ABOVE_ONE_SQL = "SELECT * FROM shop_transactions WHERE quantity > 1"


def product_quantity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and quantity of every transaction."""
    return transactions(spark, data_dir).select("transaction_id", "product_id", "quantity")


PRODUCT_QUANTITY_COLUMNS_SQL = "SELECT transaction_id, product_id, quantity FROM shop_transactions"


def mask_zero_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide every field of zero-quantity transactions; the row count is unchanged."""
    df = transactions(spark, data_dir)
    masked = F.coalesce(F.col("quantity") == 0, F.lit(False))
    return df.select(*[F.when(~masked, F.col(c)).alias(c) for c in TRANSACTION_COLUMNS],
                     masked.alias("masked"))


MASK_ZERO_QUANTITY_SQL = """
SELECT CASE WHEN quantity <> 0 THEN transaction_id END AS transaction_id,
       CASE WHEN quantity <> 0 THEN user_id END AS user_id,
       CASE WHEN quantity <> 0 THEN product_id END AS product_id,
       CASE WHEN quantity <> 0 THEN quantity END AS quantity,
       CASE WHEN quantity <> 0 THEN price END AS price,
       CASE WHEN quantity <> 0 THEN ts END AS ts,
       quantity = 0 AS masked
FROM shop_transactions
"""


def increase_prices(spark: SparkSession, data_dir: str, percent=10) -> DataFrame:
    """Every price raised by ``percent``, exactly (no rounding)."""
    df = transactions(spark, data_dir)
    return df.select("transaction_id", "price", scale_by_percent(F.col("price"), percent).alias("new_price"))


INCREASE_PRICES_SQL = """
SELECT transaction_id, price, CAST(price * 1.10 AS DECIMAL(16,4)) AS new_price FROM shop_transactions
"""


def price_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price with its fraction dropped toward zero."""
    df = transactions(spark, data_dir)
    return df.select("transaction_id", "price", truncate_to_int(F.col("price")).alias("int_price"))


PRICE_TO_INTEGER_SQL = "SELECT transaction_id, price, CAST(trunc(price) AS BIGINT) AS int_price FROM shop_transactions"


def top_product_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """All transactions of the ``n`` products with the highest revenue (ties by id)."""
    return top_k_semi_join(transactions(spark, data_dir), "product_id", F.sum(_revenue()), n)


TOP_PRODUCT_TRANSACTIONS_SQL = """
SELECT * FROM shop_transactions WHERE product_id IN (
  SELECT product_id FROM shop_transactions GROUP BY product_id
  ORDER BY sum(quantity * price) DESC NULLS LAST, product_id LIMIT 5)
"""


def most_purchased_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product with the largest total quantity; on a tie, the one seen first."""
    per = transactions(spark, data_dir).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"), F.min("transaction_id").alias("__first"))
    return per.orderBy(F.col("total_quantity").desc_nulls_last(), F.col("__first").asc()).limit(1) \
        .select("product_id", "total_quantity")


MOST_PURCHASED_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM shop_transactions GROUP BY product_id
ORDER BY sum(quantity) DESC NULLS LAST, min(transaction_id) LIMIT 1
"""
