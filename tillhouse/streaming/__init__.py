"""Structured Streaming jobs.

Late rows must never be dropped and duplicates can arrive at any time, so no watermark can safely
evict entries from a state store. State is kept in tables instead: each micro-batch reads the
affected time ranges and rewrites only the rows that change.
"""
