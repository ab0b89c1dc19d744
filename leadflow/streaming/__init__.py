"""Structured Streaming ingest of landed lead pages."""
