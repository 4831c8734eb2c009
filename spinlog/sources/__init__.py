"""Readers and writers: crawl files, CSV, Parquet and JDBC."""
