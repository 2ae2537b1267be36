"""Structured Streaming jobs: scoring, training-table upserts, log monitoring, LIBSVM ingest."""
