"""Readers and writers: Parquet tables, CSV exports, factor files and saved models."""
