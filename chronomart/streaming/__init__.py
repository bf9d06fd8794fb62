"""Structured Streaming jobs that update stored tables incrementally.

The jobs accept arbitrarily late data, so they use no watermark. State is stored in tables partitioned by key
bucket or by month, and each micro-batch overwrites only the affected partitions.
"""
