"""Readers and writers: raw feeds (Parquet or CSV) and the published warehouse."""
