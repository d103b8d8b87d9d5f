"""Structured Streaming jobs: incremental file ingest, first-arrival silver, quarantine streams."""
