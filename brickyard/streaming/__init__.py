"""Structured Streaming versions of intake, order state, daily revenue and catalog upkeep.

Every stream reads a log folder with ``readStream``, drops replayed deliveries with a
stateful ``dropDuplicates(["seq"])`` (no watermark: a late or replayed row is never lost and
never applied twice), and hands each micro-batch to ``foreachBatch``.  The batch function
applies the batch job to the last published snapshot and publishes the next one under the
batch id, so a retried batch rewrites the same version and a restart resumes from the
checkpoint without losing or repeating a row.
"""
