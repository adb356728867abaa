"""Runnable jobs and reports: each takes (spark, root) where root holds the source tables.

Jobs that publish tables write under a fresh folder in the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
