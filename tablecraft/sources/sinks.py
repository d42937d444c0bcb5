"""Sinks: headed CSV, partitioned Parquet, catalog tables and JDBC.

CSV is written so that text survives a round trip byte for byte: quotes are doubled,
fields holding separators or line breaks are quoted, and surrounding spaces are kept
(Spark trims them on write by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Options that make CSV text round-trip exactly, for writing and for reading back.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
}
# Reading back files written by ``write_csv``: NULL was written as an unquoted empty field
# and empty text as "", so a null marker no text contains keeps the two apart.
CSV_NULL_MARKER = "\u0000"
CSV_ROUNDTRIP_READ_OPTIONS = {**CSV_READ_OPTIONS, "nullValue": CSV_NULL_MARKER}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", quote_all: bool = False,
              partition_by: Sequence[str] = ()) -> None:
    """Write headed CSV, replacing earlier output by default.

    Fields holding the separator, a quote or a line break are quoted. ``quote_all``
    quotes every field but then writes NULL and empty text alike.
    """
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, exact_nulls: bool = True,
             **options) -> DataFrame:
    """Read headed CSV. With ``exact_nulls`` (files written by ``write_csv``) NULL and empty
    text stay apart; otherwise every empty field reads as NULL."""
    base = CSV_ROUNDTRIP_READ_OPTIONS if exact_nulls else CSV_READ_OPTIONS
    reader = spark.read.options(**{**base, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def append_partitioned_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append Parquet partitioned by ``partition_by``; each distinct value, NULL included,
    gets its own folder."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_table(spark: SparkSession, name: str, ddl: str, location: str,
                  fmt: str = "parquet") -> None:
    """Drop and re-create a typed catalog table stored at ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {fmt} LOCATION '{location}'")


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert-select ``df`` into a catalog table by column name."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name, overwrite=overwrite)


def jdbc_truncate_load(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                       max_connections: int = 8, properties: dict | None = None) -> None:
    """Empty a database table and load ``df`` into it, ``batch_size`` rows per commit.

    Each Spark task opens one connection, so the partition count is capped at
    ``max_connections`` with a narrow ``coalesce`` to spare the database.
    """
    options = {"url": url, "dbtable": table, "truncate": "true", "batchsize": str(batch_size),
               "numPartitions": str(max_connections), "isolationLevel": "READ_COMMITTED"}
    options.update(properties or {})
    df.write.mode("overwrite").format("jdbc").options(**options).save()


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {})).load()
