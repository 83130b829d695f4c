"""Structured Streaming versions of the incremental figures."""
