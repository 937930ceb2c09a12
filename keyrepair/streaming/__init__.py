"""Structured Streaming jobs over the write log and the lookup log."""
