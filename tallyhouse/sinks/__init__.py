"""Sinks with atomic commits and idempotent batch writes."""
