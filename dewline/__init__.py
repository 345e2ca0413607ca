"""Batch and streaming Spark jobs for temperature and humidity telemetry, and for training corpora."""

__version__ = "0.2.0"
