"""Structured Streaming jobs: the continuous archiver and running tables."""
