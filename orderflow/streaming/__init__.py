"""Structured Streaming jobs over the order topic: ingest into the raw table
(plain, replay-safe, or deduplicated across batches) and live aggregates."""
