"""Batch jobs that read from sources, process the data and write tables or models."""
