"""keyline: keyed stream jobs on Spark.

Decode topic messages and line feeds into typed tables, keep running counts
and aggregates per key, track the latest row per key, join two feeds on each
side's most recent value with optional expiry, and deliver the results as
snapshots or changelogs. Every operator is a DataFrame transform that runs on
batch tables and, where noted, on Structured Streaming.
"""
