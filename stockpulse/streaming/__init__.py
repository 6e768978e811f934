"""Incremental ingest with Structured Streaming: invoice lines and stock
documents are read as file streams and merged into keyed tables per batch."""
