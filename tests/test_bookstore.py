from decimal import ROUND_HALF_UP, Decimal

import pytest

from tablecraft.operators.maintenance import reprice_on_volume as reprice, running_total
from tablecraft.plans import bookstore as B
from tests.oracle import assert_same, duckdb_views

CASES = [
    (B.bulk_update_genre_prices, B.BULK_UPDATE_GENRE_PRICES_SQL),
    (B.backdate_join_dates, B.BACKDATE_JOIN_DATES_SQL),
    (B.audit_customer_changes, B.AUDIT_CUSTOMER_CHANGES_SQL),
    (B.archive_old_purchases, B.ARCHIVE_OLD_PURCHASES_SQL),
    (B.prolific_authors, B.PROLIFIC_AUTHORS_SQL),
    (B.title_search_the, B.TITLE_SEARCH_THE_SQL),
    (B.books_price_rank_in_genre, B.BOOKS_PRICE_RANK_IN_GENRE_SQL),
    (B.top_titles_by_genre_revenue, B.TOP_TITLES_BY_GENRE_REVENUE_SQL),
    (B.genre_avg_price, B.GENRE_AVG_PRICE_SQL),
    (B.orphan_purchases, B.ORPHAN_PURCHASES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duckdb_views(data_dir), sql)


def _brute_reprice(books, sales, threshold=10):
    price = {b: (None if p is None else Decimal(p)) for b, p in books}
    total, rises, refused = ({b: 0 for b in price} for _ in range(3))
    for _, b, q in sorted(sales):
        if b not in price:
            continue
        if total[b] + q >= threshold and price[b] is not None:
            after = (price[b] * Decimal("1.10")).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(after) > Decimal("99999999.99"):
                refused[b] += 1
                continue
            price[b], rises[b] = after, rises[b] + 1
        total[b] += q
    return {b: (price[b], rises[b], refused[b]) for b in price}


def test_reprice_matches_step_by_step(spark):
    # Made-up books and sales, including a NULL price, an unknown book, tiny and negative
    # prices, and sales split across running-total blocks.
    # Prices near the limit can rise once or not at all.
    books = [(1, "10.00"), (2, None), (3, "0.04"), (4, "10.05"), (5, "-1.00"), (6, "5.55"), (7, "95000000.00"), (8, "99999999.99"),
             (9, "90909090.90"), (10, "90909090.91"), (11, "-99999999.99"), (12, "7.00"), (13, "91000000.00"), (14, "0.00")]
    sales = [(i, 1 + i % 11, 1 + (i * 7) % 4) for i in range(1, 400)] + [(500, 99, 50)]
    sales += [(1000 + i, 13, q) for i, q in enumerate([10, 0, 6, 5, 0, 4, 3, 2, 1, 1, 0, 9])]
    bdf = spark.createDataFrame([(b, None if p is None else Decimal(p)) for b, p in books],
                                "book_id bigint, price decimal(10,2)")
    sdf = spark.createDataFrame(sales, "sale_id bigint, book_id bigint, quantity int")
    got = {r.book_id: (r.price, r.rises, r.refused_sales) for r in reprice(bdf, sdf, 10, block_size=16).collect()}
    assert got == _brute_reprice(books, sales)


def test_reprice_hand_case(spark):
    bdf = spark.createDataFrame([(1, Decimal("10.00"))], "book_id bigint, price decimal(10,2)")
    sdf = spark.createDataFrame([(1, 1, 6), (2, 1, 4), (3, 1, 1)], "sale_id bigint, book_id bigint, quantity int")
    row = reprice(bdf, sdf).collect()[0]
    assert (row.price, row.rises) == (Decimal("12.10"), 2)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reprice_job_matches_step_by_step(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb_views(data_dir)
    books = con.execute("SELECT book_id, CAST(price AS VARCHAR) FROM books").fetchall()
    sales = con.execute("SELECT sale_id, book_id, quantity FROM book_purchases").fetchall()
    found = B.reprice_on_volume(spark, data_dir)
    assert found.columns == ["book_id", "price", "rises", "refused_sales"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == _brute_reprice(books, sales)


def test_running_total_blocks(spark):
    rows = [(i, i % 3, i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "o bigint, k bigint, v int")
    got = {r.o: r.running_total for r in running_total(df, "k", "o", "v", block_size=7).collect()}
    acc = {}
    for o, k, v in rows:
        acc[k] = acc.get(k, 0) + v
        assert got[o] == acc[k]


def test_archive_rerun_archives_nothing_twice(spark, sf01, tmp_path):
    from tablecraft.sources.tables import read_table
    import datetime as dt
    p, b, c = (read_table(spark, sf01, t) for t in ("book_purchases", "books", "book_customers"))
    a, live = str(tmp_path / "archive"), str(tmp_path / "live")
    first = B.archive_purchases(spark, p, b, c, dt.date(2020, 1, 1), a, live).count()
    again = B.archive_purchases(spark, p, b, c, dt.date(2020, 1, 1), a, str(tmp_path / "live2")).count()
    assert first == again
    live_n = spark.read.parquet(live).count()
    assert live_n + first == p.count()


def test_sql_functions(spark, sf01):
    B.top_titles_by_genre_revenue(spark, sf01)
    B.genre_avg_price(spark, sf01)
    rows = spark.sql("SELECT * FROM top_titles_by_genre(1, 5)").collect()
    direct = B.top_titles_by_genre_revenue(spark, sf01).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in direct]
    avg = spark.sql("SELECT avg_price_by_genre(2) AS a").collect()[0].a
    want = [r.avg_price for r in B.genre_avg_price(spark, sf01).collect() if r.genre_id == 2][0]
    assert avg == want


def test_audit_blocks_carry_previous_record(spark):
    from tablecraft.operators.maintenance import audit_changes
    # Made-up customers and edits: one customer edited many times across blocks.
    base = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", "e@x")],
                                 "customer_id bigint, first_name string, last_name string, email string")
    import datetime as dt
    rows, state = [], {1: ("a", "x", None), 2: ("b", "y", "e@x")}
    expected = []
    for i in range(1, 60):
        c = 1 if i % 5 else 2
        old = state[c]
        new = (old[0] if i % 3 else f"n{i}", old[1], None if i % 4 == 0 else f"m{i % 7}")
        rows.append((i, c, *new, dt.datetime(2024, 7, 1) + dt.timedelta(hours=i)))
        for name, o, n in zip(("first_name", "last_name", "email"), old, new):
            if o != n:
                expected.append((i, c, name, o, n))
        state[c] = new
    rows.append((99, 3, "z", "z", "z", dt.datetime(2024, 8, 1)))
    edits = spark.createDataFrame(rows, "edit_id bigint, customer_id bigint, first_name string, "
                                        "last_name string, email string, edited_at timestamp_ntz")
    log, after = audit_changes(base, edits, block_size=8)
    got = sorted((r.edit_id, r.customer_id, r.column_name, r.old_value, r.new_value) for r in log.collect())
    assert got == sorted(expected)
    final = {r.customer_id: (r.first_name, r.last_name, r.email) for r in after.collect()}
    assert final == state


def test_small_rises_compound_without_a_cap(spark):
    from pyspark.sql import functions as F

    from tablecraft.operators.maintenance import compound

    one = spark.sql("select cast(10 as decimal(10,2)) price, 300 steps")
    assert tuple(one.select(compound(F.col("price"), F.col("steps"), Decimal("1.01"))).first()[0]) == (Decimal("197.85"), 300)


def test_archive_job_rerun_finds_its_archive(spark, sf01):
    before = B.archive_old_purchases(spark, sf01).count()
    assert B.archive_old_purchases(spark, sf01).count() == before
