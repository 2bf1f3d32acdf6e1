"""Input schemas, table scans and stored tables."""
