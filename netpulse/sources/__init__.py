"""Readers and writers: Parquet tables, CSV log lines, the JDBC inventory and NDJSON streams."""
