"""Data quality checks for sources, histories and dimensions."""
