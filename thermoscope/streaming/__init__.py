"""Incremental maintenance of the daily grid: batch merges and Structured
Streaming ingest of deliveries as they arrive."""
