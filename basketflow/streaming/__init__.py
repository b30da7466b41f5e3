"""Structured Streaming forms of the nightly jobs.

Each job reads its feed with ``readStream``, keeps what it must remember in Spark's
checkpointed state store, and writes every micro-batch idempotently (a retried batch
rewrites the same output), so a restart from the checkpoint neither loses nor doubles
rows.
"""
