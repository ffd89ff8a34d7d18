"""Structured Streaming versions of the live dashboards."""
