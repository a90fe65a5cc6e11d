"""Structured Streaming jobs: incremental ingest, per-load upserts and live aggregates."""
