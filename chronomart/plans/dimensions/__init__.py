"""Queries that publish history tables as dimensions."""
