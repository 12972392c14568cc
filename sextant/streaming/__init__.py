"""Structured Streaming versions of the word-count and dwell jobs, with durable checkpoints."""
