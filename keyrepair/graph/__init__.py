"""Iterative graph algorithms for resolving chained conflicts."""
