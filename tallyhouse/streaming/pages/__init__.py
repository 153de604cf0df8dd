"""Streaming metrics per page."""
