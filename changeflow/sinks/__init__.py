"""Sink shaping, retry-safe tables, merge-on-read state tables, writers and JDBC merges."""
