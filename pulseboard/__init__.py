"""pulseboard: product analytics over app event logs, built on Spark DataFrames.

The library turns raw feed and messenger logs into the numbers a product team
watches every day: activity cubes, KPI reports, active users and retention,
quarter-hour anomaly alerts, and A/A and A/B experiment statistics.

Layout:

* ``sources``   - declared-schema readers, the database loader and table sinks.
* ``functions`` - Column expressions (action normalisation, hashing, draws,
  p-values, message formatting).
* ``operators`` - DataFrame -> DataFrame transformations, one per metric.
* ``plans``     - end-to-end jobs that read the logs, run operators and store
  results (each also exposed as ``run_<name>(spark, source_dir)``).
* ``streaming`` - Structured Streaming versions of the bucket, alert and
  ingest jobs.
"""

__version__ = "0.1.0"
