from datetime import datetime, timedelta

from tablecraft.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, time timestamp, status int, headers map<string,string>, payload string, outcome string"


def at(hours):
    return datetime(2024, 1, 1) + timedelta(hours=hours)


# Captures made up for this test.
RECORDS = [
    ("a1", "HTTP://Example.org:80", at(0), 200, {"ETag": "x", "Date": "one", "Server": "s"}, "first", None),
    ("a2", "http://example.org/#top", at(1), 304, {"etag": "x", "DATE": "two", "Server": "t"}, None, "other"),
    ("a3", "http://example.org/", at(50), 200, {"etag": "y"}, "second", None),
    ("a4", "http://example.org/", at(50), 304, {"etag": "x"}, None, None),
    ("a5", "http://example.org/", at(200), 304, {"etag": "x"}, None, None),
    ("a6", "http://example.org/", at(201), 304, None, None, None),
    ("a6", "http://example.org/", at(201), 304, None, None, None),
    ("b1", "http://example.org/b", at(1), 304, {}, None, None),
    ("b2", "http://example.org/b", at(2), 200, {"last-modified": "m"}, "b", None),
    ("b3", "http://example.org/b", at(3), 304, {"last-modified": "n"}, None, None),
    ("b4", None, at(3), 304, {}, None, None),
    ("b5", "http://example.org/b", None, 304, {}, None, None),
    ("b6", "http://example.org/b", at(3), 200, {}, None, None),
]


def test_outcomes_and_headers(spark):
    rows = resolve_revisits(spark.createDataFrame(RECORDS, SCHEMA)).collect()
    found = sorted((r.record_id, r.outcome, r.response_id, r.payload) for r in rows)
    assert found == [
        ("a2", "resolved", "a1", "first"), ("a4", "resolved", "a1", "first"), ("a5", "changed", "a3", None),
        ("a6", "resolved", "a3", "second"), ("a6", "resolved", "a3", "second"), ("b1", "missing", None, None),
        ("b3", "changed", "b2", None), ("b4", "missing", None, None), ("b5", "missing", None, None)]
    headers = {r.record_id: r.headers for r in rows}
    assert headers["a2"] == {"etag": "x", "date": "two", "server": "s"}
    assert headers["a5"] == {"etag": "x"}


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_url(spark):
    urls = ["HTTPS://A.org:443/B?C=d#e", "http://a.org:8080", "http://a.org?x=1", " http://a.org/ ", None]
    docs = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in docs.select(canonical_url(docs.url)).collect()] == [
        "https://a.org/B?C=d", "http://a.org:8080/", "http://a.org/?x=1", "http://a.org/", None]


def test_tags_are_compared_weakly(spark):
    # Captures made up for this test.
    rows = [("a", "http://e.org/", at(0), 200, {"etag": '"x"'}, "body", None)]
    rows += [(name, "http://e.org/", at(i), 304, {"etag": tag}, None, None)
             for i, (name, tag) in enumerate([("same", 'W/"x"'), ("other", 'W/"y"')], 1)]
    found = {r.record_id: r.outcome for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"same": "resolved", "other": "changed"}
