"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablecraft.functions import (
    age_band, availability_status, clip, concat_label, contains_ignore_case, parse_date_strict,
    price_band, price_tier, season_of_month, stay_band, truncate_to_int, valid_date,
)
from tablecraft.operators.timeseries import monthly_resample, rolling_group_means


def _apply(spark, values, fn, typ):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_price_band_edges(spark):
    assert _apply(spark, [-1, 0, 99, 100, 299, 300, None], price_band, "int") == \
        [None, "Low", "Low", "Medium", "Medium", "High", None]


def test_price_tier_edges(spark):
    assert _apply(spark, [-5, 99, 100, 299, 300, None], price_tier, "int") == \
        ["budget", "budget", "mid-range", "mid-range", "luxury", "luxury"]


def test_stay_band_edges(spark):
    assert _apply(spark, [-1, 0, 2, 3, 13, 14, None], stay_band, "int") == \
        [None, "Short-term", "Short-term", "Medium-term", "Medium-term", "Long-term", None]


def test_age_band_right_closed(spark):
    assert _apply(spark, [0.0, 17.0, 17.5, 34.0, 59.0, 60.0, None], age_band, "double") == \
        [None, "Child", "Young Adult", "Young Adult", "Adult", "Senior", None]


def test_availability_status(spark):
    assert _apply(spark, [49, 50, 200, 201, -3, None], availability_status, "int") == \
        ["Rarely Available", "Occasionally Available", "Occasionally Available", "Highly Available",
         "Rarely Available", "Highly Available"]


def test_truncate_and_clip(spark):
    assert _apply(spark, [2.7, -2.7], truncate_to_int, "double") == [2, -2]
    assert _apply(spark, [12.5, -12.5, 1.0, None], lambda c: clip(c, -9.99, 9.99), "double") == \
        [9.99, -9.99, 1.0, None]


def test_valid_date_is_strict(spark):
    texts = ["2020-02-29", "2021-02-29", " 2020-01-01", "2019/05/03", "NaT", "", "not-a-date", "2020-1-05", None]
    got = _apply(spark, texts, valid_date, "string")
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, None, None]


def test_strict_parse_fails_on_bad_text(spark):
    import pytest
    df = spark.createDataFrame([("2020-01-01",), ("bad",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_date_strict(F.col("v"))).collect()
    ok = spark.createDataFrame([("2020-01-01",), (None,)], "v string")
    assert [r[0] for r in ok.select(parse_date_strict(F.col("v"))).collect()] == [dt.date(2020, 1, 1), None]


def test_text_helpers(spark):
    assert _apply(spark, ["Other", "THE END", "Theory", "abc", None],
                  lambda c: contains_ignore_case(c, "the"), "string") == [True, True, True, False, False]
    df = spark.createDataFrame([(1, "female")], "c int, s string")
    assert df.select(concat_label(F.col("c"), F.col("s"))).first()[0] == "1 female"


def test_seasons(spark):
    assert _apply(spark, [12, 1, 3, 6, 9, 11], season_of_month, "int") == \
        ["Winter", "Winter", "Spring", "Summer", "Autumn", "Autumn"]


def test_monthly_resample_fills_gaps(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 5), 3, 10), (dt.date(2020, 3, 9), 4, None)],
                               "d date, r int, p int")
    rows = monthly_resample(df, F.col("d"), "r", "p").orderBy("month_end").collect()
    assert [(r.month_end, r.r_sum, r.p_mean) for r in rows] == [
        (dt.date(2020, 1, 31), 3, 10.0), (dt.date(2020, 2, 29), 0, None), (dt.date(2020, 3, 31), 4, None)]


def test_rolling_needs_three_present_months(spark):
    values = [1, 2, 3, None, 5, 6, 7]
    rows = [("x", dt.date(2020, m, 1), float(v)) for m, v in enumerate(values, 1) if v is not None]
    rows.append(("y", dt.date(2020, 4, 1), 1.0))  # month 4 exists on the axis through another group
    df = spark.createDataFrame(rows, "g string, d date, v double")
    out = rolling_group_means(df, "g", F.col("d"), "v").filter("g = 'x'").orderBy("month_start").collect()
    assert [r.rolling_mean for r in out] == [None, None, 2.0, None, None, None, 6.0]


def test_scale_by_percent_exact(spark):
    from tablecraft.functions import scale_by_percent
    df = spark.createDataFrame([(Decimal("99.99"),)], "p decimal(10,2)")
    assert df.select(scale_by_percent(F.col("p"), 10)).first()[0] == Decimal("109.9890")


def test_positions_across_many_partitions(spark):
    import random
    from tablecraft.operators.ordering import with_positions
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice([None, 1, 2, 3]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(13)
    order = [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("c").asc()]
    got = [(r.position, r.c) for r in with_positions(df, order, start=1).collect()]
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2]))
    assert sorted(got) == [(i + 1, r[2]) for i, r in enumerate(expected)]
