"""Structured Streaming jobs. Their results do not depend on arrival order or on restarts.

A micro-batch may contain several ingestion batches or part of one, and late data is never dropped.
Spark replays interrupted micro-batches, so each one is processed idempotently.
"""
