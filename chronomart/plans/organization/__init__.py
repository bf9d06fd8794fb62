"""The management hierarchy over time."""
