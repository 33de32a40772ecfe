"""Structured Streaming jobs: span ingest, running counts and stateful views."""
