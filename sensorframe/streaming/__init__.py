"""Structured Streaming jobs that keep the clean tables and running statistics current."""
