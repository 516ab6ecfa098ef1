"""Readers for tables, text files, Kafka and in-memory collections, plus schemas and parsers for the raw feeds."""
