"""Batch and streaming anomaly detection for financial transactions with Spark."""

__version__ = "0.1.0"
