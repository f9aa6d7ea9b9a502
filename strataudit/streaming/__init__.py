"""Structured Streaming monitors and loaders over append-only layer tables."""
