"""Restartable multi-step jobs that write and verify tables."""
