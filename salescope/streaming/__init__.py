"""Structured Streaming jobs over the landing feed: ingest, threshold alerts and
running per-product and per-day totals, all checkpointed and restartable."""
