import pytest

from tablecraft.plans import passengers as P
from tablecraft.plans import shop as S
from tests.oracle import assert_same, duckdb_views

CASES = [
    (S.total_revenue, S.TOTAL_REVENUE_SQL),
    (S.distinct_users, S.DISTINCT_USERS_SQL),
    (S.user_transaction_counts, S.USER_TRANSACTION_COUNTS_SQL),
    (S.compare_period_revenue, S.COMPARE_PERIOD_REVENUE_SQL),
    (S.transactions_of_user, S.TRANSACTIONS_OF_USER_SQL),
    (S.transactions_in_date_range, S.TRANSACTIONS_IN_DATE_RANGE_SQL),
    (S.transactions_quantity_above_one, S.TRANSACTIONS_QUANTITY_ABOVE_ONE_SQL),
    (S.product_quantity_columns, S.PRODUCT_QUANTITY_COLUMNS_SQL),
    (S.mask_zero_quantity, S.MASK_ZERO_QUANTITY_SQL),
    (S.increase_prices, S.INCREASE_PRICES_SQL),
    (S.price_to_integer, S.PRICE_TO_INTEGER_SQL),
    (S.top_product_transactions, S.TOP_PRODUCT_TRANSACTIONS_SQL),
    (S.most_purchased_product, S.MOST_PURCHASED_PRODUCT_SQL),
    (P.survival_by_age_group, P.SURVIVAL_BY_AGE_GROUP_SQL),
    (P.survival_by_class, P.SURVIVAL_BY_CLASS_SQL),
    (P.survival_by_class_gender, P.SURVIVAL_BY_CLASS_GENDER_SQL),
    (P.prepare_passengers, P.PREPARE_PASSENGERS_SQL),
    (P.fare_survival_points, P.FARE_SURVIVAL_POINTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duckdb_views(data_dir), sql)


def test_approx_distinct_users_within_five_percent(spark, odd):
    con = duckdb_views(odd)
    exact = {str(m): (r, u) for m, r, u in con.execute(
        "SELECT CAST(date_trunc('month', ts) AS DATE), count(*), count(DISTINCT user_id) "
        "FROM shop_transactions GROUP BY 1").fetchall()}
    got = S.approx_distinct_users(spark, odd).collect()
    assert len(got) == len(exact)
    for row in got:
        rows, users = exact[str(row.month_start)]
        assert row.rows == rows
        assert abs(row.users - users) <= 0.05 * users


def test_date_range_end_is_midnight(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    # Made-up transactions at the edges of the range.
    rows = [(1, 1, 1, 1, Decimal("10.00"), dt.datetime(2024, 2, 20, 0, 0, 0)),
            (2, 1, 1, 1, Decimal("10.00"), dt.datetime(2024, 2, 20, 0, 0, 1)),
            (3, 1, 1, 1, Decimal("10.00"), dt.datetime(2024, 2, 10, 0, 0, 0))]
    df = spark.createDataFrame(rows, "transaction_id bigint, user_id bigint, product_id bigint, quantity int, "
                                     "price decimal(10,2), ts timestamp_ntz")
    df.write.parquet(str(tmp_path / "shop_transactions.parquet"))
    got = sorted(r.transaction_id for r in S.transactions_in_date_range(spark, str(tmp_path)).collect())
    assert got == [1, 3]
