"""Structured Streaming jobs that incrementally update tables as files arrive.

Corrections may arrive months late, so no watermark could bound in-memory state without dropping rows. State
is therefore stored in partitioned tables, and each micro-batch updates only the affected partitions.
Every update is idempotent, which gives exactly-once results when Spark replays an incomplete micro-batch.
"""
