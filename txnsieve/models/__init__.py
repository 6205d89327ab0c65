"""Fitting, scoring, evaluating and saving the anomaly models."""
