"""Structured Streaming jobs: continuous scoring, running band counts and per-batch drift.

Every query keeps a checkpoint, so a restarted query resumes from the last
committed micro-batch: rows are neither lost nor counted twice.  Late rows
are never dropped (no watermark): the aggregations keep one small state row
per group, so state is bounded by the number of batches, runs and bins.
"""
