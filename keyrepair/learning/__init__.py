"""Models that rank rows and names for staff review."""
