"""Batch jobs: standalone ingest, cleaning and transform, the full pipeline, and output audits."""
