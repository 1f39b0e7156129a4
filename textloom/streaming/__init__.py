"""Structured Streaming versions of ingest, evaluation and scoring."""
