"""Structured Streaming versions of the marts and of the landing loader."""
