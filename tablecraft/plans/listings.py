"""Listing analysis jobs over ``listings_raw``: counts, means, statistics, pivots, ranks,
monthly series, row order and scatter points.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Inputs are every raw
row, repeated rows included, with borough and room type text exactly as stored. The
``*_SQL`` constants state the same results in plain SQL over a ``listings_raw`` view;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.bands import availability_status, price_band
from tablecraft.functions.dates import valid_date
from tablecraft.operators.aggregates import (
    average_rank, box_stats, describe, grouped_means, pair_correlations, pivot_grid, value_counts,
)
from tablecraft.operators.ordering import previous_values, top_k, with_positions
from tablecraft.operators.timeseries import (
    month_of_year_means, monthly_resample, rolling_group_means, seasonal_means,
)
from tablecraft.sources.sinks import write_csv
from tablecraft.sources.tables import listings_raw
from tablecraft.session import run_dir, stored

ROOM_TYPE_COLUMNS = {
    "Entire home/apt": "entire_home_apt", "Private room": "private_room",
    "Shared room": "shared_room", "Hotel room": "hotel_room",
}
MAIN_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room")
MEAN_COLUMNS = ("price", "minimum_nights", "number_of_reviews", "availability_365")

# Row order of the raw table: id, then arrival, then price with NULL first. Rows tied on
# these should be identical; the remaining columns break any tie deterministically.
TIE_BREAK_COLUMNS = ("name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
                     "latitude", "longitude", "room_type", "minimum_nights", "number_of_reviews",
                     "last_review", "reviews_per_month", "calculated_host_listings_count",
                     "availability_365", "source_file")


def raw_order():
    return [F.col("id").asc(), F.col("arrived_at").asc(), F.col("price").asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS]]


RAW_ORDER_SQL = ("id, arrived_at, price ASC NULLS FIRST, "
                 + ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_BREAK_COLUMNS))


# Shared SQL snippet: a valid review date, or NULL.
VALID_DATE_SQL = ("CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN TRY_CAST(last_review AS DATE) END")
PRICE_BAND_SQL = ("CASE WHEN price >= 0 AND price < 100 THEN 'Low' "
                  "WHEN price >= 100 AND price < 300 THEN 'Medium' "
                  "WHEN price >= 300 THEN 'High' END")


def distinct_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct room type values, compared exactly; NULL is one value."""
    return listings_raw(spark, data_dir).select("room_type").distinct()


DISTINCT_ROOM_TYPES_SQL = "SELECT DISTINCT room_type FROM listings_raw"


def listings_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per borough text, largest first, ties by text with NULL last."""
    return value_counts(listings_raw(spark, data_dir), "neighbourhood_group", "listings")


LISTINGS_PER_BOROUGH_SQL = """
SELECT neighbourhood_group, listings,
       CAST(row_number() OVER (ORDER BY listings DESC, neighbourhood_group ASC NULLS LAST) AS INT) AS position
FROM (SELECT neighbourhood_group, count(*) AS listings FROM listings_raw GROUP BY 1)
"""


def borough_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, nights, reviews and availability by borough and price band."""
    df = listings_raw(spark, data_dir).withColumn("price_category", price_band(F.col("price")))
    return grouped_means(df, ["neighbourhood_group", "price_category"], MEAN_COLUMNS)


BOROUGH_BAND_MEANS_SQL = f"""
SELECT neighbourhood_group, price_category, avg(price) AS mean_price,
       avg(minimum_nights) AS mean_minimum_nights, avg(number_of_reviews) AS mean_number_of_reviews,
       avg(availability_365) AS mean_availability_365
FROM (SELECT *, {PRICE_BAND_SQL} AS price_category FROM listings_raw)
WHERE neighbourhood_group IS NOT NULL AND price_category IS NOT NULL
GROUP BY 1, 2
"""


def avg_price_by_borough_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per borough and room type; NULL is a group value."""
    return listings_raw(spark, data_dir).groupBy("neighbourhood_group", "room_type") \
        .agg(F.avg("price").cast("double").alias("avg_price"))


AVG_PRICE_BY_BOROUGH_ROOM_SQL = """
SELECT neighbourhood_group, room_type, avg(price) AS avg_price FROM listings_raw GROUP BY 1, 2
"""


def availability_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of availability per borough and room type."""
    df = listings_raw(spark, data_dir) \
        .filter(F.col("neighbourhood_group").isNotNull() & F.col("room_type").isNotNull())
    return df.groupBy("neighbourhood_group", "room_type").agg(
        F.avg("availability_365").cast("double").alias("mean_availability"),
        F.stddev_samp("availability_365").cast("double").alias("stddev_availability"),
    )


AVAILABILITY_MEAN_STDDEV_SQL = """
SELECT neighbourhood_group, room_type, avg(availability_365) AS mean_availability,
       stddev_samp(availability_365) AS stddev_availability
FROM listings_raw WHERE neighbourhood_group IS NOT NULL AND room_type IS NOT NULL GROUP BY 1, 2
"""


def listing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of price, nights and reviews."""
    return describe(listings_raw(spark, data_dir), ["price", "minimum_nights", "number_of_reviews"])


LISTING_DESCRIBE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM listings_raw
""" for c in ("price", "minimum_nights", "number_of_reviews"))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of price per borough."""
    return box_stats(listings_raw(spark, data_dir), "neighbourhood_group", "price")


PRICE_BOX_STATS_SQL = """
WITH d AS (SELECT neighbourhood_group AS g, price AS p FROM listings_raw
           WHERE neighbourhood_group IS NOT NULL AND price IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median,
             quantile_cont(p, 0.75) AS q3 FROM d GROUP BY g),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS neighbourhood_group, n, q1, median, q3, iqr,
       min(CASE WHEN p >= lo THEN p END) AS whisker_low, max(CASE WHEN p <= hi THEN p END) AS whisker_high,
       median - 1.57 * iqr / sqrt(n) AS notch_low, median + 1.57 * iqr / sqrt(n) AS notch_high,
       count(*) FILTER (WHERE p < lo OR p > hi) AS outliers
FROM f JOIN d ON f.g = d.g GROUP BY f.g, n, q1, median, q3, iqr
"""


def _valid_reviews(spark, data_dir):
    df = listings_raw(spark, data_dir).withColumn("review_date", valid_date(F.col("last_review")))
    return df.filter(F.col("review_date").isNotNull())


def monthly_review_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sum and mean price per calendar month of the last review, gaps included."""
    df = _valid_reviews(spark, data_dir)
    out = monthly_resample(df, F.col("review_date"), "number_of_reviews", "price")
    return out.select("month_end", F.col("number_of_reviews_sum").alias("reviews_sum"),
                      F.col("price_mean"))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series, also written as headed CSV."""
    out = monthly_review_series(spark, data_dir)
    write_csv(out.orderBy("month_end"), f"{run_dir(spark, 'monthly_review_trend')}/series")
    return out


MONTHLY_REVIEW_TREND_SQL = f"""
WITH d AS (SELECT date_trunc('month', {VALID_DATE_SQL}) AS m, number_of_reviews, price FROM listings_raw),
v AS (SELECT * FROM d WHERE m IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM v),
agg AS (SELECT m, sum(number_of_reviews) AS s, avg(price) AS a FROM v GROUP BY m)
SELECT CAST(last_day(cal.m) AS DATE) AS month_end, CAST(coalesce(s, 0) AS BIGINT) AS reviews_sum,
       a AS price_mean
FROM cal LEFT JOIN agg ON CAST(agg.m AS DATE) = cal.m
"""


def review_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviews and mean price for each month number of the last review."""
    return month_of_year_means(_valid_reviews(spark, data_dir), F.col("review_date"),
                               {"number_of_reviews": "mean_reviews", "price": "mean_price"})


MONTH_OF_YEAR_MEANS_SQL = f"""
SELECT CAST(month(d) AS INT) AS month, avg(number_of_reviews) AS mean_reviews, avg(price) AS mean_price
FROM (SELECT {VALID_DATE_SQL} AS d, number_of_reviews, price FROM listings_raw) WHERE d IS NOT NULL GROUP BY 1
"""


def review_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviews and mean price by season of the last review."""
    return seasonal_means(_valid_reviews(spark, data_dir), F.col("review_date"),
                          {"number_of_reviews": "mean_reviews", "price": "mean_price"})


SEASONAL_MEANS_SQL = f"""
SELECT CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       avg(number_of_reviews) AS mean_reviews, avg(price) AS mean_price
FROM (SELECT {VALID_DATE_SQL} AS d, number_of_reviews, price FROM listings_raw) WHERE d IS NOT NULL GROUP BY 1
"""


def pivot_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough by room type grid of mean price; an empty cell is NULL."""
    return pivot_grid(listings_raw(spark, data_dir), "neighbourhood_group", "room_type",
                      ROOM_TYPE_COLUMNS, "price", "avg")


def _pivot_sql(value, fn, fill=None):
    cells = []
    for source, name in ROOM_TYPE_COLUMNS.items():
        cell = f"{fn}(CASE WHEN room_type = '{source}' THEN {value} END)"
        if fill is not None:
            cell = f"CAST(coalesce({cell}, {fill}) AS BIGINT)"
        cells.append(f"{cell} AS {name}")
    rooms = ", ".join(f"'{r}'" for r in ROOM_TYPE_COLUMNS)
    return (f"SELECT neighbourhood_group, {', '.join(cells)} FROM listings_raw "
            f"WHERE neighbourhood_group IS NOT NULL AND room_type IN ({rooms}) GROUP BY 1")


PIVOT_MEAN_PRICE_SQL = _pivot_sql("price", "avg")


def pivot_availability_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough by price band grid of mean availability."""
    df = listings_raw(spark, data_dir).withColumn("price_category", price_band(F.col("price")))
    return pivot_grid(df, "neighbourhood_group", "price_category",
                      {"Low": "low", "Medium": "medium", "High": "high"}, "availability_365", "avg")


PIVOT_AVAILABILITY_BY_BAND_SQL = f"""
SELECT neighbourhood_group, avg(CASE WHEN b = 'Low' THEN availability_365 END) AS low,
       avg(CASE WHEN b = 'Medium' THEN availability_365 END) AS medium,
       avg(CASE WHEN b = 'High' THEN availability_365 END) AS high
FROM (SELECT *, {PRICE_BAND_SQL} AS b FROM listings_raw)
WHERE neighbourhood_group IS NOT NULL AND b IS NOT NULL GROUP BY 1
"""


def pivot_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough by room type grid of total reviews; an empty cell is 0."""
    out = pivot_grid(listings_raw(spark, data_dir), "neighbourhood_group", "room_type",
                     ROOM_TYPE_COLUMNS, "number_of_reviews", "sum", fill=0)
    return out.select("neighbourhood_group",
                      *[F.col(c).cast("bigint").alias(c) for c in ROOM_TYPE_COLUMNS.values()])


PIVOT_REVIEW_TOTALS_SQL = _pivot_sql("number_of_reviews", "sum", fill=0)


def borough_rank_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by mean price and by row count, ties sharing the mean rank."""
    df = listings_raw(spark, data_dir).filter(F.col("neighbourhood_group").isNotNull())
    groups = df.groupBy("neighbourhood_group").agg(
        F.avg("price").cast("double").alias("price"),
        F.count(F.lit(1)).alias("total_listings"))
    return groups.select(
        "neighbourhood_group", "price", "total_listings",
        average_rank(F.col("price")).alias("price_rank"),
        average_rank(F.col("total_listings")).alias("listings_rank"),
    )


BOROUGH_RANK_AVERAGE_SQL = """
WITH g AS (SELECT neighbourhood_group, avg(price) AS price, count(*) AS total_listings
           FROM listings_raw WHERE neighbourhood_group IS NOT NULL GROUP BY 1)
SELECT neighbourhood_group, price, total_listings,
  CASE WHEN price IS NOT NULL THEN
    (SELECT count(*) FROM g g2 WHERE g2.price > g.price) + ((SELECT count(*) FROM g g2 WHERE g2.price = g.price) + 1) / 2.0 END
    AS price_rank,
  (SELECT count(*) FROM g g2 WHERE g2.total_listings > g.total_listings)
    + ((SELECT count(*) FROM g g2 WHERE g2.total_listings = g.total_listings) + 1) / 2.0 AS listings_rank
FROM g
"""


def rolling_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month moving mean of monthly mean reviews per borough."""
    return rolling_group_means(_valid_reviews(spark, data_dir), "neighbourhood_group",
                               F.col("review_date"), "number_of_reviews", window=3)


ROLLING_MONTHLY_REVIEWS_SQL = f"""
WITH d AS (SELECT neighbourhood_group AS g, CAST(date_trunc('month', {VALID_DATE_SQL}) AS DATE) AS m,
                  number_of_reviews AS r FROM listings_raw),
v AS (SELECT * FROM d WHERE m IS NOT NULL AND g IS NOT NULL),
mm AS (SELECT g, m, avg(r) AS mean FROM v GROUP BY g, m),
ax AS (SELECT DISTINCT m FROM mm), gs AS (SELECT DISTINCT g FROM mm),
grid AS (SELECT gs.g, ax.m, mm.mean FROM gs CROSS JOIN ax LEFT JOIN mm ON mm.g = gs.g AND mm.m = ax.m)
SELECT g AS neighbourhood_group, m AS month_start, mean AS monthly_mean,
  CASE WHEN count(mean) OVER w = 3 THEN avg(mean) OVER w END AS rolling_mean
FROM grid WINDOW w AS (PARTITION BY g ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def approx_price_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per borough: bounded memory per group at any size.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error about
    ``n / accuracy``, far inside one percent of ``n``.
    """
    df = listings_raw(spark, data_dir) \
        .filter(F.col("neighbourhood_group").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy("neighbourhood_group").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("neighbourhood_group", F.col("n").cast("bigint").alias("n"),
                      *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def approx_distinct_hosts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per borough (NULL is a group) with exact row counts."""
    return listings_raw(spark, data_dir).groupBy("neighbourhood_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("host_id", rsd).cast("bigint").alias("hosts"))


def listing_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source files with row counts, distinct ids and arrival time."""
    return listings_raw(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings"),
        F.min("arrived_at").alias("arrived_at"))


LISTING_SOURCE_FILES_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT id) AS listings, min(arrived_at) AS arrived_at
FROM listings_raw GROUP BY 1
"""


def listings_slice_by_position(spark: SparkSession, data_dir: str, start: int = 1000,
                               end: int = 2000) -> DataFrame:
    """Rows at 0-based positions ``start <= p < end`` of the raw order, first five columns."""
    cols = ["id", "name", "host_id", "host_name", "neighbourhood_group"]
    df = listings_raw(spark, data_dir)
    # The slice lies near the start of the order, so a top-k reaches it without a full sort.
    return top_k(df, raw_order(), end, start=0).where(F.col("position") >= start).select("position", *cols)


def _raw_positions_sql():
    return f"SELECT *, row_number() OVER (ORDER BY {RAW_ORDER_SQL}) - 1 AS p FROM listings_raw"


LISTINGS_SLICE_BY_POSITION_SQL = f"""
SELECT p AS position, id, name, host_id, host_name, neighbourhood_group
FROM ({_raw_positions_sql()}) WHERE p >= 1000 AND p < 2000
"""


def listings_slice_by_label(spark: SparkSession, data_dir: str, first: int = 100,
                            last: int = 200) -> DataFrame:
    """Rows labelled ``first`` to ``last`` inclusive, labels being 0-based positions."""
    df = listings_raw(spark, data_dir)
    return top_k(df, raw_order(), last + 1, name="label", start=0).where(F.col("label") >= first) \
        .select("label", "id", "name", "price")


LISTINGS_SLICE_BY_LABEL_SQL = f"""
SELECT p AS label, id, name, price FROM ({_raw_positions_sql()}) WHERE p BETWEEN 100 AND 200
"""


def listings_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the raw order with positions from 0."""
    df = listings_raw(spark, data_dir)
    return top_k(df, raw_order(), n, start=0)


LISTINGS_HEAD_SQL = f"SELECT * EXCLUDE (p), p AS position FROM ({_raw_positions_sql()}) WHERE p < 5"


def listings_compound_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manhattan or Brooklyn, price above 100, more than 10 reviews; six columns."""
    df = listings_raw(spark, data_dir)
    kept = df.filter(F.col("neighbourhood_group").isin("Manhattan", "Brooklyn")
                     & (F.col("price") > 100) & (F.col("number_of_reviews") > 10))
    return kept.select("neighbourhood_group", "price", "minimum_nights", "number_of_reviews",
                       price_band(F.col("price")).alias("price_category"), "availability_365")


LISTINGS_COMPOUND_FILTER_SQL = f"""
SELECT neighbourhood_group, price, minimum_nights, number_of_reviews, {PRICE_BAND_SQL} AS price_category,
       availability_365
FROM listings_raw WHERE neighbourhood_group IN ('Manhattan', 'Brooklyn') AND price > 100 AND number_of_reviews > 10
"""


def listings_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrived row of each id (then the smaller price, NULL last)."""
    from tablecraft.operators.cleaning import dedupe_first
    return dedupe_first(listings_raw(spark, data_dir))


LISTINGS_DEDUPE_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at,
  price ASC NULLS LAST, {', '.join(f'{c} ASC NULLS FIRST' for c in TIE_BREAK_COLUMNS)}) AS rn
  FROM listings_raw) WHERE rn = 1
"""


def price_vs_reviews_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series, x, y) points: reviews against price for the three main room types."""
    df = listings_raw(spark, data_dir)
    kept = df.filter(F.col("room_type").isin(*MAIN_ROOM_TYPES) & F.col("price").isNotNull())
    return kept.select(F.col("room_type").alias("series"), F.col("number_of_reviews").alias("x"),
                       F.col("price").alias("y"))


PRICE_VS_REVIEWS_POINTS_SQL = """
SELECT room_type AS series, number_of_reviews AS x, price AS y FROM listings_raw
WHERE room_type IN ('Entire home/apt', 'Private room', 'Shared room') AND price IS NOT NULL
"""


def listings_sorted_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row by price falling (NULL last), reviews rising, id, arrival; with position."""
    df = listings_raw(spark, data_dir).select(
        "id", "name", "neighbourhood_group", "price", "number_of_reviews", "arrived_at")
    order = [F.col("price").desc_nulls_last(), F.col("number_of_reviews").asc(), F.col("id").asc(),
             F.col("arrived_at").asc(), F.col("name").asc_nulls_first(),
             F.col("neighbourhood_group").asc_nulls_first()]
    out = with_positions(df, order, start=1)
    return out.select("position", "id", "name", "neighbourhood_group", "price",
                      "number_of_reviews", "arrived_at")


LISTINGS_SORTED_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, number_of_reviews, id, arrived_at,
         name ASC NULLS FIRST, neighbourhood_group ASC NULLS FIRST) AS position,
       id, name, neighbourhood_group, price, number_of_reviews, arrived_at FROM listings_raw
"""


def top_expensive_listings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most expensive rows; ties by id, then arrival."""
    df = listings_raw(spark, data_dir).filter(F.col("price").isNotNull())
    order = [F.col("price").desc(), F.col("id").asc(), F.col("arrived_at").asc(),
             F.col("name").asc_nulls_first(), F.col("neighbourhood_group").asc_nulls_first(),
             F.col("room_type").asc_nulls_first()]
    return top_k(df, order, n).select(F.col("position").cast("int").alias("position"), "id", "name",
                                      "neighbourhood_group", "room_type", "price")


TOP_EXPENSIVE_LISTINGS_SQL = """
SELECT CAST(p AS INT) AS position, id, name, neighbourhood_group, room_type, price FROM (
  SELECT *, row_number() OVER (ORDER BY price DESC, id, arrived_at, name ASC NULLS FIRST,
    neighbourhood_group ASC NULLS FIRST, room_type ASC NULLS FIRST) AS p FROM listings_raw
  WHERE price IS NOT NULL) WHERE p <= 10
"""


def listings_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and minimum nights as (metric, value) rows beside nine identifying columns."""
    ids = ["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
           "latitude", "longitude", "room_type"]
    df = listings_raw(spark, data_dir).select(*ids, "price", "minimum_nights")
    return df.unpivot(ids, ["price", "minimum_nights"], "metric", "value")


LISTINGS_UNPIVOT_SQL = """
SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type,
       'price' AS metric, price AS value FROM listings_raw
UNION ALL
SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type,
       'minimum_nights', minimum_nights FROM listings_raw
"""


def listings_availability_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row classified by days available per year."""
    df = listings_raw(spark, data_dir)
    return df.select("id", "arrived_at", "availability_365",
                     availability_status(F.col("availability_365")).alias("availability_status"))


LISTINGS_AVAILABILITY_STATUS_SQL = """
SELECT id, arrived_at, availability_365,
  CASE WHEN availability_365 < 50 THEN 'Rarely Available'
       WHEN availability_365 BETWEEN 50 AND 200 THEN 'Occasionally Available'
       ELSE 'Highly Available' END AS availability_status FROM listings_raw
"""


def review_date_parts(spark: SparkSession, data_dir: str, days_back: int = 30) -> DataFrame:
    """Month number, month start and end, and the date ``days_back`` earlier per valid review."""
    d = F.col("review_date")
    return _valid_reviews(spark, data_dir).select(
        "id", d, F.month(d).cast("int").alias("month"), F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"), F.date_sub(d, days_back).alias("minus_30"))


REVIEW_DATE_PARTS_SQL = f"""
SELECT id, d AS review_date, CAST(month(d) AS INT) AS month, CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(last_day(d) AS DATE) AS month_end, CAST(d - INTERVAL 30 DAY AS DATE) AS minus_30
FROM (SELECT id, {VALID_DATE_SQL} AS d FROM listings_raw) WHERE d IS NOT NULL
"""


def listings_host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: rows, distinct listings and the host's share of all rows.

    Shows how much of the feed a single host supplies. The per-host aggregate is partial
    in every task, so a host owning a large share costs no more than any other; the
    total is a scalar subquery.
    """
    df = listings_raw(spark, data_dir)
    total = df.agg(F.count(F.lit(1))).scalar()
    per_host = df.groupBy("host_id").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("id").alias("listings"))
    return per_host.select("host_id", "rows", "listings",
                           (F.col("rows") / total).cast("double").alias("row_share"))


LISTINGS_HOST_CONCENTRATION_SQL = """
SELECT host_id, count(*) AS rows, count(DISTINCT id) AS listings,
       count(*) / (SELECT count(*) FROM listings_raw) AS row_share
FROM listings_raw GROUP BY host_id
"""

FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def listing_file_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: the date in its name, its arrival time and how many whole days
    after that date it arrived (late files change the arrival order)."""
    files = listing_source_files(spark, data_dir).select("source_file", "arrived_at")
    named = F.try_to_date(F.regexp_extract("source_file", FILE_DATE_PATTERN, 1), "yyyy-MM-dd")
    return files.select("source_file", named.alias("file_date"), "arrived_at",
                        F.datediff(F.col("arrived_at").cast("date"), named).alias("days_late"))


LISTING_FILE_ARRIVAL_DELAY_SQL = """
SELECT source_file, TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date,
       min(arrived_at) AS arrived_at,
       CAST(date_diff('day', TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE),
                      CAST(min(arrived_at) AS DATE)) AS INT) AS days_late
FROM listings_raw GROUP BY source_file
"""


def listings_price_changes(spark: SparkSession, data_dir: str, block_days: int = 1) -> DataFrame:
    """Rows whose price differs (NULL-safe) from the same listing's previous row in arrival
    order, with the previous price and the change.

    The previous row is found per listing in blocks of ``block_days`` arrival days, with
    the last row of the previous block carried over, so a listing repeated in every file
    never sits in one task.
    """
    df = listings_raw(spark, data_dir).select("id", "source_file", "arrived_at", "price")
    day = F.datediff(F.col("arrived_at").cast("date"), F.lit("1970-01-01").cast("date"))
    block = F.floor(day / F.lit(block_days))
    out = previous_values(df, "id", ["arrived_at", "price", "source_file"], block, ["price"])
    changed = out.filter(F.col("has_previous") & ~F.col("previous_price").eqNullSafe(F.col("price")))
    return changed.select("id", "source_file", "arrived_at", "previous_price", "price",
                          (F.col("price") - F.col("previous_price")).alias("price_change"))


LISTINGS_PRICE_CHANGES_SQL = """
SELECT id, source_file, arrived_at, previous_price, price, price - previous_price AS price_change FROM (
  SELECT id, source_file, arrived_at, price, lag(price) OVER w AS previous_price, row_number() OVER w AS rn
  FROM listings_raw WINDOW w AS (PARTITION BY id ORDER BY arrived_at, price ASC NULLS FIRST, source_file ASC NULLS FIRST))
WHERE rn > 1 AND previous_price IS DISTINCT FROM price
"""


HISTORY_VALUE_COLUMNS = ("name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
                         "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
                         "reviews_per_month", "calculated_host_listings_count", "availability_365")


def listings_id_history(spark: SparkSession, data_dir: str, block_days: int = 1) -> DataFrame:
    """Each listing's versions in arrival order: its first row, and every later row whose
    values differ (NULL-safe) from the listing's previous row.

    The previous row comes from ``previous_values`` in blocks of ``block_days`` arrival
    days, so a listing present in every file is spread over its blocks.
    """
    df = listings_raw(spark, data_dir)
    day = F.datediff(F.col("arrived_at").cast("date"), F.lit("1970-01-01").cast("date"))
    order = ["arrived_at", "price", "source_file", *[c for c in HISTORY_VALUE_COLUMNS if c != "price"]]
    out = previous_values(df, "id", order, F.floor(day / F.lit(block_days)), HISTORY_VALUE_COLUMNS,
                          prefix="__prev_")
    changed = F.lit(False)
    for c in HISTORY_VALUE_COLUMNS:
        changed = changed | ~F.col(f"__prev_{c}").eqNullSafe(F.col(c))
    versions = out.filter(~F.col("has_previous") | changed)
    return versions.select("id", "source_file", "arrived_at", *HISTORY_VALUE_COLUMNS)


LISTINGS_ID_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER w AS rn,
  {', '.join(f'lag({c}) OVER w AS p_{c}' for c in HISTORY_VALUE_COLUMNS)}
  FROM listings_raw WINDOW w AS (PARTITION BY id ORDER BY arrived_at, price ASC NULLS FIRST, source_file ASC NULLS FIRST,
    {', '.join(f'{c} ASC NULLS FIRST' for c in HISTORY_VALUE_COLUMNS if c != 'price')}))
SELECT id, source_file, arrived_at, {', '.join(HISTORY_VALUE_COLUMNS)} FROM o
WHERE rn = 1 OR {' OR '.join(f'p_{c} IS DISTINCT FROM {c}' for c in HISTORY_VALUE_COLUMNS)}
"""


def listings_version_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each version of a listing's values stood before the next one arrived.

    Rows are ordered by arrival, then price, then the other values, NULL last. A row that
    repeats the one before it starts no version. Versions are numbered within each arrival
    day, with what earlier days carry over, so no task holds all rows of one listing.
    """
    ordered = ("price", *[c for c in HISTORY_VALUE_COLUMNS if c != "price"])
    # Missing values sort first in Spark's structs; the flag before each value puts them last.
    values = F.struct(*[c for name in ordered for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    rows = stored(listings_raw(spark, data_dir).select("id", "arrived_at", values.alias("listed")), "version_durations")
    day = F.datediff(F.col("arrived_at").cast("date"), F.lit("1970-01-01").cast("date"))
    found = previous_values(rows, "id", ["arrived_at", "listed"], day, ["listed"])
    starts = stored(found.where(~F.col("has_previous") | ~F.col("previous_listed").eqNullSafe(F.col("listed")))
                    .select("id", "arrived_at", day.alias("day")), "version_durations")

    days = Window.partitionBy("id").orderBy("day")
    before = F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1))
    carried = starts.groupBy("id", "day").agg(F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first")).select(
        "id", "day", F.coalesce(before, F.lit(0)).alias("before"), F.lead("first").over(days).alias("next_day"))
    # Versions that arrived at the same time differ in nothing that is returned but their number.
    inside = Window.partitionBy("id", "day").orderBy("arrived_at")
    return starts.join(carried, ["id", "day"]).select(
        "id", (F.col("before") + F.row_number().over(inside)).alias("version_no"), "arrived_at",
        F.coalesce(F.lead("arrived_at").over(inside), "next_day").alias("next_arrived_at")) \
        .withColumn("days_stood", F.expr("extract(DAY FROM next_arrived_at - arrived_at)").cast("bigint"))


LISTINGS_VERSION_DURATIONS_SQL = f"""
WITH o AS (SELECT *, row_number() OVER w AS rn, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in HISTORY_VALUE_COLUMNS)}
  FROM listings_raw WINDOW w AS (PARTITION BY id ORDER BY arrived_at, price NULLS LAST,
    {', '.join(f'{c} NULLS LAST' for c in HISTORY_VALUE_COLUMNS if c != 'price')})),
v AS (SELECT id, row_number() OVER s AS version_no, arrived_at, lead(arrived_at) OVER s AS next_arrived_at FROM o
  WHERE rn = 1 OR {' OR '.join(f'p_{c} IS DISTINCT FROM {c}' for c in HISTORY_VALUE_COLUMNS)}
  WINDOW s AS (PARTITION BY id ORDER BY rn))
SELECT *, CAST(floor(epoch(next_arrived_at - arrived_at) / 86400) AS BIGINT) AS days_stood FROM v
"""


COMPARED_FIGURES = ("price", "minimum_nights", "number_of_reviews", "reviews_per_month",
                    "calculated_host_listings_count", "availability_365")


def listings_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the listing figures move together, per room type."""
    return pair_correlations(listings_raw(spark, data_dir), "room_type", COMPARED_FIGURES)


LISTINGS_CORRELATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT room_type, '{a}' AS column_a, '{b}' AS column_b, count(x) AS rows_used,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT room_type, CASE WHEN ok THEN x END AS x, CASE WHEN ok THEN y END AS y FROM (
  SELECT *, coalesce(isfinite(x) AND isfinite(y), false) AS ok FROM (
    SELECT room_type, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM listings_raw)))
GROUP BY room_type""" for i, a in enumerate(COMPARED_FIGURES) for b in COMPARED_FIGURES[i + 1:])
