"""Batch jobs that catch up, read and recompute the running totals."""
