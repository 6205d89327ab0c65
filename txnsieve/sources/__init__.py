"""Readers for message topics, CSV exports, JSON archives and Parquet tables."""
