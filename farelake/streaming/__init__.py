"""Structured Streaming jobs: continuous offer landing, quote dedupe and scoring, windowed monitors.

Every stream is checkpointed and writes through an exactly-once path: either
Spark's file sink (with its commit log) or a ``foreachBatch`` writer that
overwrites the ``batch_id=N`` partition, so replaying a batch after a restart
replaces what the failed attempt left instead of adding to it.
"""
