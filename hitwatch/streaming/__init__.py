"""Structured Streaming jobs that run the detectors on the live feed."""
