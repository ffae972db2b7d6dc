"""Structured Streaming versions of the review and catalog jobs.

Each job reads its source as a file stream with a declared schema, keeps state in
Spark's checkpointed state store, and writes through ``foreachBatch`` with writes that
are idempotent per batch id, so a restart from the checkpoint neither loses nor repeats
rows.
"""
