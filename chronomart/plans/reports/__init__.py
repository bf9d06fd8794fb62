"""Reports built on the history tables."""
