"""Structured Streaming jobs: incremental preparation, scoring, de-duplication, label
upserts, routing, running counts and training-log metrics."""
