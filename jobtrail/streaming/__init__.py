"""Structured Streaming jobs built on the batch projection and chunk index."""
