"""Structured Streaming jobs over the listing log and landed pages."""
