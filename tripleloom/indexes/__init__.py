"""Secondary indexes over a stored graph, for load-once, query-many workloads.

Indexes are plain Parquet tables stored alongside the graph, each built from one of its parts. Parts
are immutable, so indexes never become stale, and after a merge only the new part needs indexing.
"""
