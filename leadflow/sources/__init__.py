"""Readers: landed lead pages, dictionary payloads, raw landed files and registry tables."""
