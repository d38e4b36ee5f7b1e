"""Structured Streaming jobs: the incremental trip load and continuously maintained daily metrics."""
