"""Readers and writers: CSV extracts, the Parquet lake, extract snapshots and JDBC tables."""
