"""Structured Streaming jobs built from the batch operators.

Each job is a ``readStream`` source, the same DataFrame operators as the
batch jobs, and an idempotent sink (``foreachBatch`` with insert-if-absent
or keyed upsert), with one checkpoint per query, so a stop and restart at
any point neither loses nor doubles rows.
"""
