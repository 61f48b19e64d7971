"""Structured Streaming jobs that score message topics with saved models."""
