"""Sinks: the JDBC truncate-and-load replaces rows, CSV keeps text and NULLs apart."""

import uuid
from tablecraft.sources.sinks import  read_csv, write_csv


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up text with quotes, separators, line breaks, padding and empty text.
    rows = [(1, None), (2, ""), (3, 'say "hi", then\nleave'), (4, "  padded  "), (5, "\\N")]
    df = spark.createDataFrame(rows, "id int, s string")
    write_csv(df, str(tmp_path / "c"))
    back = sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "c"), schema="id int, s string").collect())
    assert back == rows
