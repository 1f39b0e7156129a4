"""Readers and writers: Parquet tables, raw CSV content, CSV folders."""
