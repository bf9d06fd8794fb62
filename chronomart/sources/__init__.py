"""Data I/O: sources with declared schemas, stored tables and the shared scratch folder."""
