"""Streaming queries that incrementally update graphs and running totals.

No query uses a watermark, so late data is never dropped and deduplication has no time limit. Each
query stores its checkpoint alongside its outputs and resumes from it on restart.
"""
