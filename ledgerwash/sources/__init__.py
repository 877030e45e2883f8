"""Readers and writers for Parquet tables, delivered CSV files and incrementally loaded tables."""
