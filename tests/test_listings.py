import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.ordering import previous_values
from tablecraft.plans import listings as L
from tablecraft.sources.tables import LISTING_DDL
from tests.oracle import assert_same, duckdb_views

CASES = [
    (L.distinct_room_types, L.DISTINCT_ROOM_TYPES_SQL),
    (L.listings_per_borough, L.LISTINGS_PER_BOROUGH_SQL),
    (L.borough_band_means, L.BOROUGH_BAND_MEANS_SQL),
    (L.avg_price_by_borough_room, L.AVG_PRICE_BY_BOROUGH_ROOM_SQL),
    (L.availability_mean_stddev, L.AVAILABILITY_MEAN_STDDEV_SQL),
    (L.listing_describe, L.LISTING_DESCRIBE_SQL),
    (L.price_box_stats, L.PRICE_BOX_STATS_SQL),
    (L.monthly_review_series, L.MONTHLY_REVIEW_TREND_SQL),
    (L.review_month_means, L.MONTH_OF_YEAR_MEANS_SQL),
    (L.review_season_means, L.SEASONAL_MEANS_SQL),
    (L.pivot_mean_price, L.PIVOT_MEAN_PRICE_SQL),
    (L.pivot_availability_by_band, L.PIVOT_AVAILABILITY_BY_BAND_SQL),
    (L.pivot_review_totals, L.PIVOT_REVIEW_TOTALS_SQL),
    (L.borough_rank_average, L.BOROUGH_RANK_AVERAGE_SQL),
    (L.rolling_monthly_reviews, L.ROLLING_MONTHLY_REVIEWS_SQL),
    (L.listing_source_files, L.LISTING_SOURCE_FILES_SQL),
    (L.listings_slice_by_position, L.LISTINGS_SLICE_BY_POSITION_SQL),
    (L.listings_slice_by_label, L.LISTINGS_SLICE_BY_LABEL_SQL),
    (L.listings_compound_filter, L.LISTINGS_COMPOUND_FILTER_SQL),
    (L.listings_dedupe_first, L.LISTINGS_DEDUPE_FIRST_SQL),
    (L.price_vs_reviews_points, L.PRICE_VS_REVIEWS_POINTS_SQL),
    (L.listings_sorted_by_price, L.LISTINGS_SORTED_BY_PRICE_SQL),
    (L.top_expensive_listings, L.TOP_EXPENSIVE_LISTINGS_SQL),
    (L.listings_unpivot, L.LISTINGS_UNPIVOT_SQL),
    (L.listings_availability_status, L.LISTINGS_AVAILABILITY_STATUS_SQL),
    (L.review_date_parts, L.REVIEW_DATE_PARTS_SQL),
    (L.listings_host_concentration, L.LISTINGS_HOST_CONCENTRATION_SQL),
    (L.listing_file_arrival_delay, L.LISTING_FILE_ARRIVAL_DELAY_SQL),
    (L.listings_price_changes, L.LISTINGS_PRICE_CHANGES_SQL),
    (L.listings_id_history, L.LISTINGS_ID_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duckdb_views(data_dir), sql)


def test_head_is_first_five(spark, sf01):
    con = duckdb_views(sf01)
    out = L.listings_head(spark, sf01)
    assert [r.position for r in out.orderBy("position").collect()] == [0, 1, 2, 3, 4]
    assert_same(out, con, L.LISTINGS_HEAD_SQL)


def test_approx_quartiles_within_one_percent(spark, odd):
    con = duckdb_views(odd)
    got = {r.neighbourhood_group: r for r in L.approx_price_quartiles(spark, odd).collect()}
    for g, n in con.execute("SELECT neighbourhood_group, count(price) FROM listings_raw "
                            "WHERE neighbourhood_group IS NOT NULL GROUP BY 1").fetchall():
        if n == 0:
            continue
        row = got[g]
        assert row.n == n
        prices = sorted(p for (p,) in con.execute(
            "SELECT price FROM listings_raw WHERE neighbourhood_group = ? AND price IS NOT NULL", [g]).fetchall())
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i for i, v in enumerate(prices, 1) if v == q]
            assert ranks, (g, q)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_hosts_within_five_percent(spark, odd):
    con = duckdb_views(odd)
    exact = dict(((g, (r, h)) for g, r, h in con.execute(
        "SELECT neighbourhood_group, count(*), count(DISTINCT host_id) FROM listings_raw GROUP BY 1").fetchall()))
    for row in L.approx_distinct_hosts(spark, odd).collect():
        rows, hosts = exact[row.neighbourhood_group]
        assert row.rows == rows
        assert abs(row.hosts - hosts) <= 0.05 * hosts


def test_price_changes_across_blocks(spark, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    # Made-up rows: one listing arriving over several days, with repeats and a NULL price.
    prices = [100, 100, 120, None, None, 90, 90, 95]
    rows = [(7, f"f{i}.csv", dt.datetime(2020, 7, 1) + dt.timedelta(hours=11 * i), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "id bigint, source_file string, arrived_at timestamp_ntz, price int")
    from tablecraft.operators.ordering import previous_values
    day = F.datediff(F.col("arrived_at").cast("date"), F.lit("1970-01-01").cast("date"))
    out = previous_values(df, "id", ["arrived_at", "price", "source_file"], day, ["price"]).orderBy("arrived_at")
    got = [(r.previous_price, r.has_previous) for r in out.collect()]
    assert got == [(None, False)] + [(p, True) for p in prices[:-1]]


def test_only_followed_blocks_hand_on_their_last_row(spark):
    rows = [(1, 1, "a"), (1, 2, None), (1, 11, "b"), (1, 35, "b"), (2, 3, "c"), (3, 12, None), (3, 12, None), (None, 4, "d"), (4, None, "e")]
    df = spark.createDataFrame(rows, "id bigint, at bigint, name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = previous_values(df, "id", ["at", "name"], F.floor(F.col("at") / 10), ["name"])
        got = sorted(((r.id, r.at, r.has_previous, r.previous_name) for r in out.collect()), key=str)
        plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == [(1, 1, False, None), (1, 11, True, None), (1, 2, True, "a"), (1, 35, True, "b"), (2, 3, False, None),
                   (3, 12, False, None), (3, 12, True, None)]
    # The rows themselves are shuffled once, for their order and for what blocks hand on.
    assert "ReusedExchange" in plan


def test_versions_that_arrive_together(spark, tmp_path):
    day = lambda d, hour=0: dt.datetime(2020, 7, d, hour)
    # Made-up rows: several values at one time, a day that begins with the values the day before ended with, and repeated rows.
    steps = [(1, 10, day(1)), (1, None, day(1)), (1, 20, day(1)), (1, None, day(2, 5)), (1, 20, day(4)), (1, 20, day(4)), (2, 5, day(3))]
    rows = spark.createDataFrame(steps, "id bigint, price int, arrived_at timestamp_ntz")
    rest = [f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in LISTING_DDL.split(", ") if c.split()[0] not in ("id", "price")]
    rows.selectExpr("*", *rest, "'f.csv' AS source_file").write.parquet(str(tmp_path / "listings_raw.parquet"))
    found = sorted(map(tuple, L.listings_version_durations(spark, str(tmp_path)).collect()))
    assert found == [(1, 1, day(1), day(1), 0), (1, 2, day(1), day(1), 0), (1, 3, day(1), day(4), 3), (1, 4, day(4), None, None),
                     (2, 1, day(3), None, None)]
