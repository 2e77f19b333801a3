"""Structured Streaming jobs over the live feeds.

Duplicate and late readings can arrive after any delay and must still be counted exactly once, so a
watermark could never safely evict state. State that grows with the number of readings is therefore
stored in the lake, partitioned by date, and each micro-batch reads only the partitions it affects.
"""
