"""Data sources and sinks: Parquet, CSV, daily file folders and JDBC databases."""
