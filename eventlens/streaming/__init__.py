"""Structured Streaming support: job execution and state management across micro-batches."""
