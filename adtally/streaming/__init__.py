"""Structured Streaming versions of the incremental jobs (file streams with checkpoints)."""
