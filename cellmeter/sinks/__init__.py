"""Writers: JDBC serving tables and the Parquet archive."""
