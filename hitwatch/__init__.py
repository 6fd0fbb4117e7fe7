"""Anomaly detection for website click events, built on Spark."""

__version__ = "0.1.0"
