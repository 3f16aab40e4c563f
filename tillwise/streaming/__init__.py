"""Structured Streaming jobs that incrementally update tables as invoice lines, files and requests arrive."""
