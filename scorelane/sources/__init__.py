"""Readers and writers: tables, files, message topics, models, keyed tables."""
