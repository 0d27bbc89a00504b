"""Structured Streaming jobs over the profile topic.

Every micro-batch is handled in ``foreachBatch`` and written idempotently:
tables are partitioned by their key and by ``batch_id`` and written with
dynamic partition overwrite, so a retried batch replaces exactly what it
wrote before. Results are recomputed from an event log for the people or
months a batch touches, so late records update their own month or person
without any watermark and results do not depend on batch boundaries.
"""
