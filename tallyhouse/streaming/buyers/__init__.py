"""Streaming metrics per visitor and per order."""
