"""Bookstore jobs: reports over books, authors, genres, customers and purchases, and the
set-based maintenance jobs that replace stored procedures and triggers.

Maintenance jobs write their new snapshots and logs to a fresh folder below the
session's shared folder and return the result the job is about.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tablecraft.operators.history import with_record_of_day
from tablecraft.operators.joins import (
    average_price_by_genre, foreign_key_orphans, names_with_more_than, rank_by_price_in_group,
    register_avg_price_function, register_top_titles_function, title_search, top_titles_by_revenue,
)
from tablecraft.operators.maintenance import (
    AUDITED_COLUMNS, archive_split, audit_changes, backdate_join_dates as backdate, bulk_update_prices,
    reprice_on_volume as reprice,
)
from tablecraft.operators.scores import add_scores
from tablecraft.session import job_dir, run_dir, stored
from tablecraft.sources.tables import read_table

log = logging.getLogger("tablecraft")


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _log_report(name: str, report: DataFrame) -> dict:
    row = report.collect()[0].asDict()
    log.info("%s: %s", name, row)
    return row


def bulk_update_genre_prices(spark: SparkSession, data_dir: str, genre_id: int = 3,
                             percent: Decimal = Decimal("5.00")) -> DataFrame:
    """Raise one genre's prices by a percentage; reports the books matched."""
    books = _t(spark, data_dir, "books")
    updated, report = bulk_update_prices(books, genre_id, percent)
    _log_report("bulk price update", report)
    return updated


BULK_UPDATE_GENRE_PRICES_SQL = """
SELECT book_id, title, author_id, genre_id,
  CASE WHEN genre_id = 3 THEN CAST(round(price * 1.05, 2) AS DECIMAL(10,2)) ELSE price END AS price, published_date
FROM books
"""


def backdate_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each customer's join date back to the first purchase when that is earlier."""
    out, report = backdate(_t(spark, data_dir, "book_customers"), _t(spark, data_dir, "book_purchases"))
    _log_report("join dates changed", report)
    return out


BACKDATE_JOIN_DATES_SQL = """
WITH f AS (SELECT customer_id, min(sale_date) AS first FROM book_purchases
           WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1)
SELECT c.customer_id, first_name, last_name, email,
  CASE WHEN f.first IS NOT NULL AND f.first < c.join_date THEN f.first ELSE c.join_date END AS join_date
FROM book_customers c LEFT JOIN f ON c.customer_id = f.customer_id
"""


def audit_customer_changes(spark: SparkSession, data_dir: str, actor: str = "etl_user") -> DataFrame:
    """Apply customer edits in order, log every changed name or email, and write the
    customer table as it stands after all edits."""
    base = _t(spark, data_dir, "book_customers")
    log_rows, after = audit_changes(base, _t(spark, data_dir, "customer_edits"), actor=actor)
    after.write.mode("overwrite").parquet(f"{run_dir(spark, 'audit_customer_changes')}/customers")
    return log_rows


AUDIT_CUSTOMER_CHANGES_SQL = """
WITH s AS (
  SELECT customer_id, first_name, last_name, email, 0 AS seq, NULL::BIGINT AS edit_id, NULL::TIMESTAMP AS edited_at
  FROM book_customers
  UNION ALL
  SELECT customer_id, first_name, last_name, email, 1, edit_id, edited_at FROM customer_edits
  WHERE customer_id IN (SELECT customer_id FROM book_customers)),
l AS (SELECT *, lag(first_name) OVER w AS o_first, lag(last_name) OVER w AS o_last, lag(email) OVER w AS o_email
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY seq, edit_id))
SELECT edit_id, customer_id, 'first_name' AS column_name, o_first AS old_value, first_name AS new_value,
       edited_at AS changed_at, 'etl_user' AS changed_by FROM l WHERE seq = 1 AND o_first IS DISTINCT FROM first_name
UNION ALL
SELECT edit_id, customer_id, 'last_name', o_last, last_name, edited_at, 'etl_user' FROM l
WHERE seq = 1 AND o_last IS DISTINCT FROM last_name
UNION ALL
SELECT edit_id, customer_id, 'email', o_email, email, edited_at, 'etl_user' FROM l
WHERE seq = 1 AND o_email IS DISTINCT FROM email
"""


def reprice_on_volume(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Final price, rises and refused sales per book under the compounding volume rule.

    Only a sale whose rise would exceed DECIMAL(10,2) is refused.
    """
    return reprice(_t(spark, data_dir, "books"), _t(spark, data_dir, "book_purchases"), threshold)


def archive_old_purchases(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Move purchases dated before ``cutoff`` (and meeting the archive's rules) into an
    archive table; returns the archive rows with their original sale ids.

    The archive is written first, then the live table without archived rows; a rerun
    over the same data folder finds that archive and appends only sales it does not hold yet.
    """
    folder = job_dir(spark, "archive_old_purchases", data_dir)
    archive_path = f"{folder}/archive"
    live_path = f"{folder}/live"
    purchases = _t(spark, data_dir, "book_purchases")
    archived = archive_purchases(spark, purchases, _t(spark, data_dir, "books"),
                                 _t(spark, data_dir, "book_customers"), cutoff, archive_path, live_path)
    return archived


def archive_purchases(spark: SparkSession, purchases: DataFrame, books: DataFrame, customers: DataFrame,
                      cutoff, archive_path: str, live_path: str) -> DataFrame:
    """One archiving run against an archive folder that may already hold rows.

    The split is a deterministic function of the inputs (filters and key lookups), so
    the archive and the live table are each computed from it without staging a copy of
    all purchases. The archive is appended first, skipping sales it already holds; the
    live table is then written without any archived sale.
    """
    tagged = archive_split(purchases, books, customers, cutoff)
    candidates = tagged.filter(F.col("__state") == "archive").drop("__state")
    existing = _existing(spark, archive_path, purchases.schema)
    if existing is not None:
        candidates = candidates.join(existing.select("sale_id"), "sale_id", "left_anti")
    candidates.write.mode("append").parquet(archive_path)
    archive = spark.read.parquet(archive_path).select(*purchases.columns)
    live = tagged.filter(F.col("__state") != "archive").drop("__state") \
        .join(archive.select("sale_id"), "sale_id", "left_anti")
    live.write.mode("overwrite").parquet(live_path)
    rejected = tagged.agg(F.count_if(F.col("__state") == "rejected")).first()[0]
    log.info("archive: rejected rows kept live %s", rejected)
    return archive


def _existing(spark, path, schema):
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


ARCHIVE_OLD_PURCHASES_SQL = """
SELECT p.sale_id, p.book_id, p.customer_id, p.quantity, p.sale_date FROM book_purchases p
WHERE p.sale_date < DATE '2020-01-01' AND p.book_id IS NOT NULL AND p.customer_id IS NOT NULL
  AND p.book_id IN (SELECT book_id FROM books) AND p.customer_id IN (SELECT customer_id FROM book_customers)
"""


def prolific_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names with more than three books."""
    return names_with_more_than(_t(spark, data_dir, "books"), _t(spark, data_dir, "authors"), 3)


PROLIFIC_AUTHORS_SQL = """
SELECT a.name, count(*) AS total FROM books b JOIN authors a ON b.author_id = a.author_id
GROUP BY a.name HAVING count(*) > 3
"""


def title_search_the(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose title contains 'the' in any case, with author, genre and date."""
    return title_search(_t(spark, data_dir, "books"), _t(spark, data_dir, "authors"),
                        _t(spark, data_dir, "genres"), "the")


TITLE_SEARCH_THE_SQL = """
SELECT b.book_id, b.title, a.name AS author, g.genre_name, b.published_date
FROM books b JOIN authors a ON b.author_id = a.author_id JOIN genres g ON b.genre_id = g.genre_id
WHERE lower(b.title) LIKE '%the%'
"""


def books_price_rank_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by falling price within genre (NULL first); ties share a rank."""
    return rank_by_price_in_group(_t(spark, data_dir, "books"), _t(spark, data_dir, "genres"))


BOOKS_PRICE_RANK_IN_GENRE_SQL = """
SELECT g.genre_name, b.book_id, b.title, b.price,
  CAST(rank() OVER (PARTITION BY b.genre_id ORDER BY b.price DESC NULLS FIRST) AS INT) AS price_rank
FROM books b JOIN genres g ON b.genre_id = g.genre_id
"""


def top_titles_by_genre_revenue(spark: SparkSession, data_dir: str, genre_id: int = 1, n: int = 5) -> DataFrame:
    """Top ``n`` titles of a genre by sales revenue at the current price.

    The same query is also registered as the SQL table function ``top_titles_by_genre``.
    """
    books, purchases = _t(spark, data_dir, "books"), _t(spark, data_dir, "book_purchases")
    register_top_titles_function(spark, books, purchases)
    return top_titles_by_revenue(books, purchases, genre_id, n)


TOP_TITLES_BY_GENRE_REVENUE_SQL = """
SELECT CAST(position AS INT) AS position, title, total_revenue FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, title ASC NULLS FIRST) AS position, *
  FROM (SELECT b.title, CAST(sum(p.quantity * b.price) AS DECIMAL(38,2)) AS total_revenue
        FROM books b JOIN book_purchases p ON b.book_id = p.book_id WHERE b.genre_id = 1 GROUP BY b.title))
WHERE position <= 5
"""


def genre_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean book price of each genre to two places; also registered as the SQL scalar
    function ``avg_price_by_genre``."""
    books = _t(spark, data_dir, "books")
    register_avg_price_function(spark, books)
    return average_price_by_genre(books, _t(spark, data_dir, "genres"))


GENRE_AVG_PRICE_SQL = """
SELECT g.genre_id, g.genre_name, CAST(round(avg(b.price), 2) AS DECIMAL(10,2)) AS avg_price
FROM genres g LEFT JOIN books b ON b.genre_id = g.genre_id GROUP BY g.genre_id, g.genre_name
"""


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that break a foreign key to books or customers."""
    return foreign_key_orphans(_t(spark, data_dir, "book_purchases"), _t(spark, data_dir, "books"),
                               _t(spark, data_dir, "book_customers"))


ORPHAN_PURCHASES_SQL = """
SELECT sale_id, 'book' AS broken, book_id, customer_id FROM book_purchases
WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
UNION ALL
SELECT sale_id, 'customer', book_id, customer_id FROM book_purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM book_customers)
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back in each month after their first purchase.

    Customers are grouped by the month of their first purchase. A customer's purchases are
    reduced to the distinct months before they are counted, so busy customers weigh no more.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    bought = (read_table(spark, data_dir, "book_purchases").where("customer_id is not null and sale_date is not null")
              .groupBy("customer_id").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months")))
    active = (bought.select("cohort", F.explode("months").alias("month"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(F.count("*").alias("active_customers")))
    # Everyone is active in the month of their first purchase.
    sized = active.withColumn("cohort_size", F.first("active_customers").over(Window.partitionBy("cohort").orderBy("months_later")))
    return sized.select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
                        "months_later", "cohort_size", "active_customers",
                        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
  SELECT customer_id, date_trunc('month', sale_date) AS month,
    min(date_trunc('month', sale_date)) OVER (PARTITION BY customer_id) AS cohort
  FROM book_purchases WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM bought GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, month) AS months_later, n AS cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / n AS retention
FROM bought JOIN sizes USING (cohort) GROUP BY cohort, month, n
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 by how recently, how often and for how much they
    bought, to choose whom to win back or reward.

    Purchases are valued at the book's current price; those of unknown or unpriced books
    count, but add nothing to the amount spent.
    """
    sales = _t(spark, data_dir, "book_purchases").where("customer_id is not null and sale_date is not null")
    valued = sales.join(_t(spark, data_dir, "books").select("book_id", "price"), "book_id", "left")
    spent = F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast("decimal(38,2)")
    customers = stored(valued.groupBy("customer_id").agg(
        F.max("sale_date").alias("last"), F.count(F.lit(1)).alias("purchases"), spent.alias("spent")), "customer_scores")
    scored = add_scores(customers, {"last": "recency_score", "purchases": "frequency_score", "spent": "spent_score"})
    today = customers.agg(F.max("last")).scalar()
    return scored.select("customer_id", F.datediff(today, "last").cast("bigint").alias("days_since_last"),
                         "purchases", "spent", "recency_score", "frequency_score", "spent_score")


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, max(sale_date) AS last, count(*) AS purchases,
    CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS spent
  FROM book_purchases LEFT JOIN books USING (book_id)
  WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, date_diff('day', last, max(last) OVER ()) AS days_since_last, purchases, spent,
  CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS spent_score
FROM c
"""


def purchase_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the name and email its customer had on that day, to reissue old
    receipts as they were."""
    return with_record_of_day(
        _t(spark, data_dir, "book_purchases").select("sale_id", "customer_id", "book_id", "quantity", "sale_date"), "sale_date",
        _t(spark, data_dir, "book_customers"), _t(spark, data_dir, "customer_edits"), "customer_id", AUDITED_COLUMNS)


PURCHASE_CUSTOMER_DETAILS_SQL = """
SELECT sale_id, p.customer_id, book_id, quantity, sale_date,
  CASE WHEN e.edit_id IS NULL THEN c.first_name ELSE e.first_name END AS first_name,
  CASE WHEN e.edit_id IS NULL THEN c.last_name ELSE e.last_name END AS last_name,
  CASE WHEN e.edit_id IS NULL THEN c.email ELSE e.email END AS email, e.edit_id
FROM book_purchases p
LEFT JOIN book_customers c ON c.customer_id = p.customer_id AND sale_date IS NOT NULL
LEFT JOIN customer_edits e ON e.customer_id = c.customer_id AND CAST(edited_at AS DATE) <= sale_date
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY e.edit_id DESC NULLS LAST) = 1
"""
