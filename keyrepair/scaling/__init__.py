"""Utilities that keep data skew and long lineages from overloading a task."""
