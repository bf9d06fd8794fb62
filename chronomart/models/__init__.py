"""Machine learning models for history tables and extracts, trained and applied on Spark."""
