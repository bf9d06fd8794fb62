"""Sketches, samples and forecasts for operating the mart."""
