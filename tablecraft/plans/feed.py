"""Listing feed jobs over ``feed_lines``: the raw lines are first written back as the CSV
files they came from, then loaded the way each loader needs: inferred, typed, skipping
bad records, across two header layouts, as an external table, or as a typed copy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import run_dir
from tablecraft.sources.feed import (
    build_files, read_by_own_header, read_csv_files, read_infer, read_skip_bad, read_typed, reject_reasons,
)
from tablecraft.sources.sinks import insert_into, replace_table
from tablecraft.sources.tables import LISTING_COLUMNS, LISTING_DDL, read_table

log = logging.getLogger("tablecraft")

LISTING_TYPES = dict(part.strip().split(" ", 1) for part in LISTING_DDL.split(","))
FEED_LAYOUT_FOLDERS = ("feed/v1", "feed/v2")


def _built(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    lines = read_table(spark, data_dir, "feed_lines")
    root = f"{run_dir(spark, job)}/files"
    build_files(lines, root)
    return lines, root


def feed_csv_infer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header layout read with types inferred from the text, unioned by name."""
    lines, root = _built(spark, data_dir, "feed_csv_infer_load")
    return read_infer(spark, lines, root)


def feed_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed files read with the declared 16 listing columns in header order; bad or
    missing fields become NULL and v2's extra license column is ignored."""
    _, root = _built(spark, data_dir, "feed_typed_load")
    return read_typed(spark, root, [f"{root}/{d}" for d in FEED_LAYOUT_FOLDERS])


def feed_load_skip_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records that fit the declared schema; quarantine the rest with their text."""
    lines, root = _built(spark, data_dir, "feed_load_skip_bad")
    folder = root.rsplit("/", 1)[0]
    loaded, rejected = read_skip_bad(spark, lines, root, f"{folder}/parsed")
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    counts = spark.read.parquet(f"{folder}/parsed").agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.col("_corrupt_record").isNull()).alias("loaded"),
        F.count_if(F.col("_corrupt_record").isNotNull()).alias("rejected")).collect()[0]
    log.info("feed load: %s", counts.asDict())
    return loaded


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with two header layouts in one table; the extra license column passes through."""
    lines, root = _built(spark, data_dir, "feed_schema_drift")
    out = read_by_own_header(spark, lines, root, LISTING_TYPES)
    if "license" not in out.columns:
        out = out.withColumn("license", F.lit(None).cast("string"))
    return out.select(*LISTING_COLUMNS, "license", "file_name")


def feed_external_table(spark: SparkSession, data_dir: str, table: str = "feed_v1_external") -> DataFrame:
    """A table defined over the v1 feed files in place (headers skipped), then queried."""
    _, root = _built(spark, data_dir, "feed_external_table")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"""CREATE TABLE {table} ({LISTING_DDL}) USING csv
                  OPTIONS (header 'true', multiLine 'true', quote '"', escape '"', mode 'PERMISSIVE')
                  LOCATION '{root}/feed/v1'""")
    return spark.sql(f"SELECT * FROM {table}")


def feed_typed_copy(spark: SparkSession, data_dir: str, table: str = "feed_typed_copy") -> DataFrame:
    """All files below feed/ (any depth) read as text under the 16 listing names, cast to
    the target types (bad text becomes NULL) and written to a typed table."""
    _, root = _built(spark, data_dir, "feed_typed_copy")
    text = ", ".join(f"{c} STRING" for c in LISTING_COLUMNS)
    raw = read_csv_files(spark, f"{root}/feed", schema=text, recursiveFileLookup="true")
    typed = raw.select(*[F.col(c).try_cast(LISTING_TYPES[c]).alias(c) for c in LISTING_COLUMNS])
    replace_table(spark, table, LISTING_DDL, f"{root.rsplit('/', 1)[0]}/table")
    insert_into(typed, table)
    return spark.table(table)


def feed_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected feed record: the file, whether its field count was wrong or a value
    did not convert, and the first such column with its text."""
    lines, root = _built(spark, data_dir, "feed_reject_reasons")
    return reject_reasons(spark, lines, root, LISTING_TYPES)


def feed_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records (all 16 values equal, NULL equal to NULL) found in more than one file:
    the record, the number of files and copies, and the first and last file by name.

    One aggregation over the typed records, partial in every task, so a record copied into
    every file costs no more than any other.
    """
    _, root = _built(spark, data_dir, "feed_repeated_records")
    records = read_typed(spark, root, [f"{root}/{d}" for d in FEED_LAYOUT_FOLDERS])
    grouped = records.groupBy(*LISTING_COLUMNS).agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("copies"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
    return grouped.filter(F.col("files") > 1)
