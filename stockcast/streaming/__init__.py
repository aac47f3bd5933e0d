"""Structured Streaming jobs over the daily feed and raw invoice lines."""
