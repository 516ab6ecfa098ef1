"""Tokenization and word counts."""
