"""Sinks: tables, per-tag folders, row callbacks, key-value hashes, topics."""
