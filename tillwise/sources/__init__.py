"""Readers and writers for shop tables, CSV exports, versioned output and saved models."""
