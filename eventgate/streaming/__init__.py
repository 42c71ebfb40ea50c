"""Structured Streaming ingest: micro-batches of the topic loaded into the event table."""
