"""Structured Streaming versions of the bucket, alert and export-ingest jobs.

Each stream keeps its progress and state in a checkpoint under the cluster's
``spark.checkpoint.dir`` and writes with exactly-once semantics, so a query
stopped at any point and started again neither loses nor repeats output.
"""
