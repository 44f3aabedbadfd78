"""Incremental and Structured Streaming versions of the decoding and scoring jobs."""
