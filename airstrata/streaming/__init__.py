"""Structured Streaming jobs that update tables incrementally as readings arrive.

Spark's state store holds only bounded state. State that must be retained indefinitely to handle
arbitrarily late data is kept in tables partitioned by event time, and each micro-batch reads and
rewrites only the affected periods.
"""
