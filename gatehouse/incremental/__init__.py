"""Persisted tables that are updated incrementally with each batch instead of being fully rebuilt."""
