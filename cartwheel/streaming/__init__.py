"""Structured Streaming pipelines: bronze ingest, silver scoring, gold refresh,
session state and live offer scores."""
