"""Borough repair, versions of listings, the market after every commit, customer scores and old receipts."""

import datetime as dt

import pytest

from tablecraft.operators.cleaning import repair_labels
from tablecraft.operators.history import group_history, with_record_of_day
from tablecraft.operators.scores import add_scores
from tablecraft.plans import bookstore as B
from tablecraft.plans import history as H
from tablecraft.plans import listings as L
from tests.oracle import assert_same, duckdb_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(H.borough_market_history, H.BOROUGH_MARKET_HISTORY_SQL),
                                      (L.listings_version_durations, L.LISTINGS_VERSION_DURATIONS_SQL),
                                      (B.customer_value_scores, B.CUSTOMER_VALUE_SCORES_SQL),
                                      (B.purchase_customer_details, B.PURCHASE_CUSTOMER_DETAILS_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duckdb_views(f"{data_root}/{folder}"), sql)


def test_labels_are_filled_and_spelled_alike(spark):
    rows = [("Queens", "a"), ("Queens", "a"), (" queens\t", "a"), (None, "a"), ("\n", "b"), ("Bronx", "c"), ("Queens", "c"),
            (None, "c"), (None, None)]
    found = repair_labels(spark.createDataFrame(rows, "label string, near string"), "label", "near").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("Queens", "a", "none"), ("Queens", "a", "none"), ("Queens", "a", "spelling"), ("Queens", "a", "neighbourhood"),
        (None, "b", "unknown"), ("Bronx", "c", "none"), ("Queens", "c", "none"), ("Bronx", "c", "neighbourhood"),
        (None, None, "unknown")], key=str)


def test_groups_after_every_commit(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, 1, day(1), "insert", 7, "x", 10), (2, 1, day(2), "insert", 8, "x", None), (3, 5, day(3), "update", 7, "y", 20),
            (4, 5, day(3), "update", 7, None, 30), (5, 9, day(4), "delete", 8, None, None), (6, 9, day(4), "insert", 9, "z", 1),
            (7, 2000, day(5), "delete", 7, None, None), (8, 3000, day(6), "insert", 7, "x", 5)]
    changes = spark.createDataFrame(rows, "change_id long, version long, committed_at timestamp_ntz, action string, id long, g string, v int")
    found = {(r.version, r.g): (r.committed_at.day, r["keys"], r["mean"]) for r in group_history(changes, "id", "g", "v").collect()}
    assert found == {(1, "x"): (2, 2, 10.0), (5, "x"): (3, 1, None), (5, None): (3, 1, 30.0), (9, None): (4, 1, 30.0),
                     (9, "z"): (4, 1, 1.0), (2000, "z"): (5, 1, 1.0), (3000, "z"): (6, 1, 1.0), (3000, "x"): (6, 1, 5.0)}


def test_equal_figures_score_alike(spark):
    found = add_scores(spark.createDataFrame([(v,) for v in [0] * 6 + [1, 2, 3, 3]], "v int"), {"v": "score"}).collect()
    assert sorted(map(tuple, found)) == [(0, 1)] * 6 + [(1, 4), (2, 4), (3, 5), (3, 5)]
    assert add_scores(spark.createDataFrame([], "v int"), {"v": "score"}).collect() == []


def test_later_edits_leave_earlier_receipts_alone(spark):
    # People made up for this test.
    day = lambda n: dt.date(2024, 1, n)
    base = spark.createDataFrame([(1, "Old")], "k long, name string")
    edits = spark.createDataFrame([(10, 1, "New", dt.datetime(2024, 1, 5, 23)), (11, 1, None, dt.datetime(2024, 1, 3, 1)),
                                   (12, 2, "Nobody", dt.datetime(2024, 1, 1))], "edit_id long, k long, name string, edited_at timestamp_ntz")
    facts = spark.createDataFrame([(1, day(2)), (1, day(3)), (1, day(9)), (1, day(9)), (1, None), (2, day(9)), (None, day(9))], "k long, d date")
    found = with_record_of_day(facts, "d", base, edits, "k", ["name"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, day(2), "Old", None), (1, day(3), None, 11), (1, day(9), None, 11), (1, day(9), None, 11), (1, None, None, None),
        (2, day(9), None, None), (None, day(9), None, None)], key=str)
