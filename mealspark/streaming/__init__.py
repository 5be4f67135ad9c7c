"""Structured Streaming jobs that update tables incrementally and restart without losing or duplicating rows.

Rows can arrive days late and must never be dropped, so no job uses a watermark. State is stored in RocksDB or
Parquet, and each micro-batch rewrites only the affected partitions.
"""
