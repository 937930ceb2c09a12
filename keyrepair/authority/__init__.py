"""Query the profile service, the source of truth for names and uuids, and process the results."""
