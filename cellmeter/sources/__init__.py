"""Readers: Parquet table folders, the message topic, JDBC and the archive."""
