"""Idempotent sinks for Parquet tables and text files."""
