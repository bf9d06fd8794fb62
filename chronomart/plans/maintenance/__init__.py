"""Occasional maintenance jobs that rewrite the history tables."""
