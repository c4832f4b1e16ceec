"""Structured Streaming jobs that incrementally update tables from messages, documents and events.

All jobs accept arbitrarily late events, and their results do not depend on micro-batch boundaries. Each
job checkpoints its progress and can restart from that checkpoint without data loss or duplicates.

``start_...`` functions take a streaming DataFrame and return the running query. Functions that take
``(spark, data_dir)`` replay a stored dataset through one of these jobs and return the resulting table.
"""
