"""Spark data pipelines for a booking cancellation model."""

__version__ = "0.1.0"
