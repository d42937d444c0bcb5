"""CSV feeds: rebuild files from their lines, and read them the ways a loader needs.

``build_files`` writes each file's lines, in line order, to ``{root}/{file_name}``. Lines
are hash-partitioned by file and sorted inside each partition, and a vectorised writer
streams them batch by batch, so a file is never held in memory whole. A retried task
rewrites the same paths, so a lost executor leaves no partial file behind.

The readers use Spark's CSV source with RFC quoting (double quotes, doubled inside a
quoted field, fields spanning lines), so multi-line files are read whole per file and
the files are read in parallel.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import ship_to_executors
from tablecraft.sources.sinks import CSV_READ_OPTIONS
from tablecraft.sources.tables import LISTING_COLUMNS, LISTING_DDL


def _filesystem(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path.replace("file:", "", 1))


def build_files(lines: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write every ``file_name``'s ``line`` values joined by newlines in ``line_no`` order.

    Returns one row per file written (file_name, lines). Repeated (file_name, line_no)
    rows are copies and are written once.
    """
    spark = lines.sparkSession
    ship_to_executors(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Hash partitioning by file_name already clusters (file_name, line_no), so dropping
    # copies needs no second shuffle.
    ordered = lines.select("file_name", "line_no", "line").repartition(n, "file_name") \
        .dropDuplicates(["file_name", "line_no"]).sortWithinPartitions("file_name", "line_no")
    target = root

    def write(batches):
        filesystem, base = _filesystem(target)
        current, stream, count, done = None, None, 0, []
        try:
            for pdf in batches:
                for name, line in zip(pdf["file_name"], pdf["line"]):
                    if name != current:
                        if stream is not None:
                            stream.close()
                            done.append((current, count))
                        path = f"{base}/{name}"
                        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                        stream, current, count = filesystem.open_output_stream(path), name, 0
                    stream.write((line + "\n").encode("utf-8"))
                    count += 1
        finally:
            if stream is not None:
                stream.close()
                done.append((current, count))
        yield pd.DataFrame(done, columns=["file_name", "lines"])

    written = ordered.mapInPandas(write, "file_name string, lines bigint")
    return written.checkpoint(eager=True)


def file_headers(lines: DataFrame) -> list[tuple[tuple[str, ...], list[str]]]:
    """Distinct header layouts and the files having each.

    Only (header, file name) pairs reach the driver, one per file, the same metadata
    Spark's own file listing holds; they are grouped by layout there.
    """
    pairs = lines.filter(F.col("line_no") == 1).select("line", "file_name").distinct().collect()
    layouts: dict[str, list[str]] = {}
    for row in pairs:
        layouts.setdefault(row.line, []).append(row.file_name)
    out = []
    for line, files in layouts.items():
        columns = tuple(next(csv.reader(io.StringIO(line))))
        out.append((columns, sorted(files)))
    return sorted(out)


def _paths(root: str, files: Sequence[str]) -> list[str]:
    return [f"{root}/{f}" for f in files]


def relative_name(root: str):
    """Column: the file's name relative to ``root``, from the scan's file metadata."""
    prefix = os.path.abspath(root.replace("file:", "", 1)) if "://" not in root else root
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    return F.when(path.startswith(prefix + "/"), F.substring(path, len(prefix) + 2, 1 << 30)).otherwise(path)


def read_csv_files(spark: SparkSession, paths: Sequence[str] | str, schema: str | None = None,
                   infer: bool = False, **options) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_infer(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Each header layout read with inferred types, then unioned by column name."""
    frames = []
    for _, files in file_headers(lines):
        df = read_csv_files(spark, _paths(root, files), infer=True)
        frames.append(df.withColumn("file_name", relative_name(root)))
    return _union(_agree_types(frames))


def _agree_types(frames: list[DataFrame]) -> list[DataFrame]:
    """Where layouts inferred different types for a column, keep that column as text in
    all of them (an implicit numeric cast of text would fail under ANSI)."""
    seen: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            seen.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {name for name, types in seen.items() if len(types) > 1}
    return [df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in mixed else F.col(f"`{c}`")
                        for c in df.columns]) for df in frames]


def read_typed(spark: SparkSession, root: str, paths: Sequence[str] | str, with_file: bool = True,
               **options) -> DataFrame:
    """Declared listing schema by position; bad or missing fields become NULL."""
    df = read_csv_files(spark, paths, schema=LISTING_DDL, **options)
    return df.withColumn("file_name", relative_name(root)) if with_file else df


def read_skip_bad(spark: SparkSession, lines: DataFrame, root: str, stage: str) -> tuple[DataFrame, DataFrame]:
    """Split records into loaded and rejected by their file's own header.

    A record is rejected when its field count differs from the header or a non-empty
    field does not parse as its column's type. Parsed rows are staged to Parquet first,
    because Spark cannot filter on the corrupt-record column of an unstaged scan.
    Returns (loaded: listing columns + file_name, rejected: file_name + raw text).
    """
    staged = []
    for columns, files in file_headers(lines):
        extra = [c for c in columns if c not in LISTING_COLUMNS]
        ddl = LISTING_DDL + "".join(f", `{c}` STRING" for c in extra) + ", _corrupt_record STRING"
        if list(columns[:len(LISTING_COLUMNS)]) != list(LISTING_COLUMNS):
            raise ValueError(f"unexpected header layout: {columns}")
        df = read_csv_files(spark, _paths(root, files), schema=ddl,
                            columnNameOfCorruptRecord="_corrupt_record")
        staged.append(df.select(*LISTING_COLUMNS, "_corrupt_record", relative_name(root).alias("file_name")))
    _union(staged).write.mode("overwrite").parquet(stage)
    parsed = spark.read.parquet(stage)
    loaded = parsed.filter(F.col("_corrupt_record").isNull()).select(*LISTING_COLUMNS, "file_name")
    rejected = parsed.filter(F.col("_corrupt_record").isNotNull()) \
        .select("file_name", F.col("_corrupt_record").alias("raw_record"))
    return loaded, rejected


def read_by_own_header(spark: SparkSession, lines: DataFrame, root: str, types: dict[str, str]) -> DataFrame:
    """Each file read by its own header as text, known columns converted (``try_cast``),
    unknown columns passed through as text, layouts unioned by name."""
    frames = []
    for columns, files in file_headers(lines):
        ddl = ", ".join(f"`{c}` STRING" for c in columns)
        df = read_csv_files(spark, _paths(root, files), schema=ddl)
        frames.append(df.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                                  for c in columns], relative_name(root).alias("file_name")))
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def reject_reasons(spark: SparkSession, lines: DataFrame, root: str, types: dict[str, str]) -> DataFrame:
    """Why each rejected record was rejected: 'field_count' when its field count differs
    from its file's header, else 'bad_value' with the first column (in header order)
    whose non-empty text does not convert to the column's type, and that text."""
    frames = []
    for columns, files in file_headers(lines):
        ddl = ", ".join(f"`{c}` STRING" for c in columns) + ", _corrupt_record STRING"
        df = read_csv_files(spark, _paths(root, files), schema=ddl, columnNameOfCorruptRecord="_corrupt_record")
        known = [c for c in columns if c in types and types[c].upper() != "STRING"]
        bad = [F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(types[c]).isNull() for c in known]
        first_col = F.coalesce(*[F.when(b, F.lit(c)) for b, c in zip(bad, known)], F.lit(None).cast("string"))
        first_val = F.coalesce(*[F.when(b, F.col(f"`{c}`")) for b, c in zip(bad, known)], F.lit(None).cast("string"))
        miscount = F.col("_corrupt_record").isNotNull()
        frames.append(df.select(
            relative_name(root).alias("file_name"),
            F.when(miscount, F.lit("field_count")).when(first_col.isNotNull(), F.lit("bad_value")).alias("reason"),
            F.when(~miscount, first_col).alias("column_name"),
            F.when(~miscount, first_val).alias("bad_value")))
    return _union(frames).filter(F.col("reason").isNotNull())
