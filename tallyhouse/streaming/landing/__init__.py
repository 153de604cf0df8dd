"""Streaming ingestion jobs for typed clicks, topic archives, dead letters and user changes."""
