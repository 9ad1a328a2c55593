"""Structured Streaming jobs: landing, incremental curation, live aggregates.

Every job keeps its checkpoint beside its output, writes each micro-batch
idempotently (a replayed batch writes a new attempt that supersedes the old
one) and can run with an ``availableNow`` trigger to process everything
available and stop.
"""
