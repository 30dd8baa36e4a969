"""Structured Streaming ingest, enrichment and aggregation over landed files."""
