"""Structured Streaming jobs that keep tables, alerts and forecasts up to date."""
