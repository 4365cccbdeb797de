"""Readers and writers for fetched files, CSV, Parquet layers and tables that support upserts."""
