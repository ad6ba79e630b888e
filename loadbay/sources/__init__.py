"""Readers that turn a source (CSV, JSON, Parquet, JDBC, paged API) into a DataFrame."""
