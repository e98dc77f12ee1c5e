"""Structured Streaming jobs: continuous raw landing, bronze upkeep and landing/fetch monitors.

Every job reads a folder of Parquet files as a file stream, keeps its progress and state in a
checkpoint location, and writes through ``foreachBatch`` in a way that is idempotent per batch,
so a query restarted from its checkpoint neither loses nor repeats rows.
"""
