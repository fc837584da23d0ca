"""Declared schemas, raw-table readers and curated-table writers."""
