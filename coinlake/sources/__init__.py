"""Readers: landed tables, API responses, staged snapshots and external sources."""
