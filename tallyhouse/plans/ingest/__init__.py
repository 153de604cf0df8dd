"""Ingestion of raw text files into typed tables and message topics."""
