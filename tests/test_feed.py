"""Feed loaders checked against an independent parse with Python's csv module."""

import csv
import io
import re
from collections import defaultdict

import pytest

from tablecraft.plans import feed as FD
from tablecraft.sources.tables import LISTING_COLUMNS
from tests.oracle import duckdb_views, normalized

INT_COLUMNS = {"price", "minimum_nights", "number_of_reviews", "calculated_host_listings_count",
               "availability_365"}
BIGINT_COLUMNS = {"id", "host_id"}
DOUBLE_COLUMNS = {"latitude", "longitude", "reviews_per_month"}
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _convert(col, text):
    """None when empty or not a valid value of the column's type."""
    if text is None or text == "":
        return None
    if col in INT_COLUMNS or col in BIGINT_COLUMNS:
        if not INTEGER.match(text):
            return None
        v = int(text)
        limit = 2**31 if col in INT_COLUMNS else 2**63
        return v if -limit <= v < limit else None
    if col in DOUBLE_COLUMNS:
        try:
            return float(text)
        except ValueError:
            return None
    return text


def _files(data_dir):
    con = duckdb_views(data_dir)
    files = defaultdict(list)
    for f, _, line in con.execute("SELECT DISTINCT file_name, line_no, line FROM feed_lines ORDER BY 1, 2").fetchall():
        files[f].append(line)
    out = {}
    for f, lines in files.items():
        recs = list(csv.reader(io.StringIO("\n".join(lines) + "\n")))
        out[f] = (recs[0], recs[1:])
    return out


def _typed_rows(data_dir, with_file=True, only=None):
    rows = []
    for f, (_, recs) in _files(data_dir).items():
        if only and not f.startswith(only):
            continue
        for r in recs:
            vals = [_convert(c, r[i] if i < len(r) else None) for i, c in enumerate(LISTING_COLUMNS)]
            rows.append(tuple(vals) + ((f,) if with_file else ()))
    return rows


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _same(df, rows):
    got = normalized([tuple(r) for r in df.collect()])
    assert got == normalized(rows)


def test_typed_load(spark, folder):
    df = FD.feed_typed_load(spark, folder)
    assert df.columns == [*LISTING_COLUMNS, "file_name"]
    _same(df, _typed_rows(folder))


def test_external_table_v1_only(spark, folder):
    df = FD.feed_external_table(spark, folder)
    assert df.columns == list(LISTING_COLUMNS)
    _same(df, _typed_rows(folder, with_file=False, only="feed/v1/"))


def test_typed_copy(spark, folder):
    df = FD.feed_typed_copy(spark, folder)
    _same(df, _typed_rows(folder, with_file=False))


def test_schema_drift(spark, folder):
    df = FD.feed_schema_drift(spark, folder)
    assert df.columns == [*LISTING_COLUMNS, "license", "file_name"]
    rows = []
    for f, (hdr, recs) in _files(folder).items():
        for r in recs:
            d = {c: (r[i] if i < len(r) else None) for i, c in enumerate(hdr)}
            lic = d.get("license") or None
            rows.append(tuple(_convert(c, d.get(c)) for c in LISTING_COLUMNS) + (lic, f))
    _same(df, rows)


def test_skip_bad_splits_records(spark, folder):
    df = FD.feed_load_skip_bad(spark, folder)
    loaded, total = [], 0
    for f, (hdr, recs) in _files(folder).items():
        for r in recs:
            total += 1
            if len(r) != len(hdr):
                continue
            d = dict(zip(hdr, r))
            vals = [_convert(c, d[c]) for c in LISTING_COLUMNS]
            if any(d[c] != "" and v is None for c, v in zip(LISTING_COLUMNS, vals)):
                continue
            loaded.append(tuple(vals) + (f,))
    assert len(loaded) < total
    _same(df, loaded)


def test_infer_load_reads_every_record(spark, folder):
    df = FD.feed_csv_infer_load(spark, folder)
    assert df.count() == sum(len(recs) for _, recs in _files(folder).values())
    assert "license" in df.columns and "file_name" in df.columns
    df.write.format("noop").mode("overwrite").save()


def test_reject_reasons(spark, folder):
    want = []
    for f, (hdr, recs) in _files(folder).items():
        for r in recs:
            if len(r) != len(hdr):
                want.append((f, "field_count", None, None))
                continue
            d = dict(zip(hdr, r))
            for c in LISTING_COLUMNS:
                if c in INT_COLUMNS | BIGINT_COLUMNS | DOUBLE_COLUMNS and d[c] != "" and _convert(c, d[c]) is None:
                    want.append((f, "bad_value", c, d[c]))
                    break
    got = FD.feed_reject_reasons(spark, folder)
    assert got.columns == ["file_name", "reason", "column_name", "bad_value"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    total = sum(len(recs) for _, recs in _files(folder).values())
    assert len(want) == total - FD.feed_load_skip_bad(spark, folder).count()


def test_repeated_records(spark, folder):
    from collections import defaultdict
    seen = defaultdict(list)
    for row in _typed_rows(folder):
        seen[row[:-1]].append(row[-1])
    want = [(*k, len(set(v)), len(v), min(v), max(v)) for k, v in seen.items() if len(set(v)) > 1]
    got = FD.feed_repeated_records(spark, folder)
    assert got.columns == [*LISTING_COLUMNS, "files", "copies", "first_file", "last_file"]
    _same(got, want)


def test_repeated_records_made_up_feed(spark, tmp_path):
    # Made-up feed: one record copied into two files (with an empty field), one record once.
    header = ",".join(LISTING_COLUMNS)
    rec = '1,"Flat, ""sunny""",2,Ann,Bronx,X,40.8,-73.9,Private room,50,1,0,,,1,10'
    other = "9,Other,2,Ann,Bronx,X,40.8,-73.9,Private room,70,1,0,,,1,10"
    rows = [("feed/v1/a.csv", 1, header), ("feed/v1/a.csv", 2, rec), ("feed/v1/a.csv", 3, other),
            ("feed/v1/b.csv", 1, header), ("feed/v1/b.csv", 2, rec), ("feed/v2/c.csv", 1, header),
            ("feed/v2/c.csv", 2, rec)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string") \
        .write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = FD.feed_repeated_records(spark, str(tmp_path)).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.id, row.name, row.files, row.copies) == (1, 'Flat, "sunny"', 3, 3)
    assert (row.first_file, row.last_file) == ("feed/v1/a.csv", "feed/v2/c.csv")
