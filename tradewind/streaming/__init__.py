"""Structured Streaming jobs: the loader, and monitors that incrementally update tables from the topics."""
