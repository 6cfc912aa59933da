"""Readers and writers for input tables, raw text formats and persisted outputs."""
