"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a configured writer; optionally override the
trigger, then call ``start()``. Checkpoints are stored alongside the job's tables. Each micro-batch
is written either as a load named after the batch or as an idempotent upsert, so restarts neither
lose nor duplicate rows. No watermarks are used, so late data is never dropped and keys never expire.
"""
