"""Sources and sinks: Parquet tables, CSV feeds, catalog tables, JDBC and matrix files."""
