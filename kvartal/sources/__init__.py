"""Readers and writers: Parquet tables, headed CSV files, page tables."""
