"""Structured Streaming jobs over landed change batches and an appended source.

Every job reads files as they land (``readStream``), keeps its progress in a
checkpoint folder (so a restart never rereads applied files), and writes
through ``foreachBatch`` sinks that are idempotent per micro-batch id, since a
micro-batch may run again after a failure.
"""
