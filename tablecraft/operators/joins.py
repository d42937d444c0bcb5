"""Join-based reports: group counts after a join, keyword search, ranks within groups,
top titles by revenue, semi-joins to a top-k and foreign-key orphans.

Dimension tables (authors, genres, books, customers) are joined without hints: adaptive
execution measures each side at run time and broadcasts it only when it is small, and
otherwise splits skewed keys of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.text import contains_ignore_case
from tablecraft.operators.ordering import top_k


def names_with_more_than(books: DataFrame, authors: DataFrame, minimum: int = 3) -> DataFrame:
    """Author names (exact text; namesakes merge, NULL is one name) with more than
    ``minimum`` books."""
    joined = books.select("author_id").join(authors.select("author_id", "name"), "author_id")
    counts = joined.groupBy("name").agg(F.count(F.lit(1)).alias("total"))
    return counts.filter(F.col("total") > minimum)


def title_search(books: DataFrame, authors: DataFrame, genres: DataFrame, needle: str = "the") -> DataFrame:
    """Books whose title contains ``needle`` in any case, one row per book, with author
    and genre names (inner joins)."""
    hits = books.filter(contains_ignore_case(F.col("title"), needle))
    return hits.join(authors.select("author_id", F.col("name").alias("author")), "author_id") \
        .join(genres.select("genre_id", "genre_name"), "genre_id") \
        .select("book_id", "title", "author", "genre_name", "published_date")


def rank_by_price_in_group(books: DataFrame, genres: DataFrame) -> DataFrame:
    """Rank books by falling price within genre, NULL prices first; ties share a rank.

    Instead of a window over every book of a genre (one task per genre), books are
    counted per (genre, price); a window over those distinct prices gives each price the
    number of books before it, and the ranks are joined back null-safely on (genre, price).
    """
    joined = books.join(genres.select("genre_id", "genre_name"), "genre_id")
    counts = joined.groupBy("genre_id", "price").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("genre_id").orderBy(F.col("price").desc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(F.col("genre_id").alias("__g"), F.col("price").alias("__p"),
                          (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("int").alias("price_rank"))
    cond = (F.col("genre_id") == F.col("__g")) & F.col("price").eqNullSafe(F.col("__p"))
    return joined.join(ranks, cond).select("genre_name", "book_id", "title", "price", "price_rank")


def revenue_by_title(books: DataFrame, purchases: DataFrame, genre_id: int) -> DataFrame:
    """Revenue per title (books sharing a title merge) for one genre at current prices."""
    genre_books = books.filter(F.col("genre_id") == F.lit(genre_id)).select("book_id", "title", "price")
    sales = purchases.select("book_id", "quantity").join(genre_books, "book_id")
    return sales.groupBy("title").agg(
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("total_revenue"))


def top_titles_by_revenue(books: DataFrame, purchases: DataFrame, genre_id: int, n: int) -> DataFrame:
    """The ``n`` titles of a genre with the highest revenue (NULL first, then by title)."""
    revenue = revenue_by_title(books, purchases, genre_id)
    order = [F.col("total_revenue").desc_nulls_first(), F.col("title").asc_nulls_first()]
    return top_k(revenue, order, n).select(F.col("position").cast("int").alias("position"),
                                           "title", "total_revenue")


TOP_TITLES_FUNCTION_BODY = """
SELECT position, title, total_revenue FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, title ASC NULLS FIRST) AS INT) AS position,
         title, total_revenue
  FROM (SELECT b.title, CAST(sum(p.quantity * b.price) AS DECIMAL(38,2)) AS total_revenue
        FROM {books} b JOIN {purchases} p ON b.book_id = p.book_id
        WHERE b.genre_id = p_genre_id GROUP BY b.title))
WHERE position <= p_top_n
"""


def register_top_titles_function(spark: SparkSession, books: DataFrame, purchases: DataFrame,
                                 name: str = "top_titles_by_genre") -> str:
    """Expose the top-titles query as a SQL table function ``name(genre_id, n)``."""
    books.createOrReplaceTempView(f"{name}_books")
    purchases.createOrReplaceTempView(f"{name}_purchases")
    body = TOP_TITLES_FUNCTION_BODY.format(books=f"{name}_books", purchases=f"{name}_purchases")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_genre_id BIGINT, p_top_n INT)
                  RETURNS TABLE (position INT, title STRING, total_revenue DECIMAL(38,2))
                  RETURN {body}""")
    return name


def average_price_by_genre(books: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean price per genre rounded half up to cents; NULL for a genre without prices."""
    means = books.filter(F.col("genre_id").isNotNull()).groupBy("genre_id") \
        .agg(F.avg("price").alias("__avg"))
    return genres.select("genre_id", "genre_name").join(means, "genre_id", "left").select(
        "genre_id", "genre_name", F.round("__avg", 2).cast("decimal(10,2)").alias("avg_price"))


def register_avg_price_function(spark: SparkSession, books: DataFrame,
                                name: str = "avg_price_by_genre") -> str:
    """Expose a genre's mean price as a scalar SQL function ``name(genre_id)``."""
    books.createOrReplaceTempView(f"{name}_books")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_genre_id BIGINT)
                  RETURNS DECIMAL(10,2)
                  RETURN (SELECT CAST(round(avg(price), 2) AS DECIMAL(10,2)) FROM {name}_books
                          WHERE genre_id = p_genre_id)""")
    return name


def foreign_key_orphans(purchases: DataFrame, books: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per purchase and broken key: 'book' when book_id has no book, 'customer'
    when a non-NULL customer_id has no customer. Two anti-joins, no fan-out."""
    cols = ["sale_id", "book_id", "customer_id"]
    p = purchases.select(*cols)
    no_book = p.filter(F.col("book_id").isNotNull()) \
        .join(books.select("book_id"), "book_id", "left_anti").withColumn("broken", F.lit("book"))
    no_cust = p.filter(F.col("customer_id").isNotNull()) \
        .join(customers.select("customer_id"), "customer_id", "left_anti").withColumn("broken", F.lit("customer"))
    return no_book.unionByName(no_cust).select("sale_id", "broken", "book_id", "customer_id")


def top_k_semi_join(facts: DataFrame, key: str, score, k: int) -> DataFrame:
    """All rows of ``facts`` whose ``key`` is among the ``k`` keys with the highest
    ``score`` (ties by key). The top-k is at most ``k`` rows, so broadcasting it is safe."""
    scores = facts.groupBy(key).agg(score.alias("__score"))
    top = scores.orderBy(F.col("__score").desc_nulls_last(), F.col(key).asc()).limit(k).select(key)
    return facts.join(F.broadcast(top), key, "left_semi").select(*facts.columns)
