"""Structured Streaming jobs: continuous request scoring and request monitoring."""
