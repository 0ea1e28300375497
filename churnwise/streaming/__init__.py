"""Structured Streaming jobs: continuous request scoring and operational metrics."""
