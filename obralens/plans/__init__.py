"""Batch jobs for the medallion layers, star schema, profiling, reports and incremental merges."""
