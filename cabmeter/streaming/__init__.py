"""Structured Streaming jobs: running trip counts, feature-store append, continuous scoring."""
