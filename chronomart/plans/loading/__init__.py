"""Reading, staging and landing source data."""
