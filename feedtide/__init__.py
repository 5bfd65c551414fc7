"""Streaming, batch and sentiment analytics for a public social feed, built on PySpark."""

__version__ = "0.2.0"
