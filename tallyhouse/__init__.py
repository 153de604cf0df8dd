"""Batch and streaming Spark jobs over a web shop's users, orders and page clicks."""

__version__ = "0.1.0"
