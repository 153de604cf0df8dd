"""Batch jobs, grouped by data domain."""
