"""Structured Streaming versions of the incremental jobs.

Each stream reads a table's files with a declared schema, keeps its progress
in a checkpoint folder, and writes through ``foreachBatch`` with idempotent
merges or batch-keyed overwrites, so a batch replayed after a failure or a
restart changes nothing.
"""
