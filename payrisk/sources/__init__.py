"""Readers for the raw feeds, landed files and source manifests."""
