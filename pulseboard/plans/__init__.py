"""End-to-end jobs.

Each ``run_<name>(spark, source_dir, ...)`` reads the logs under
``source_dir`` with declared schemas, runs the operators as one lazy plan and
returns a DataFrame.  Jobs that maintain a table (the daily cube, the
outbox, the cleaned logs) write it first and return what they stored.
Scheduled jobs take ``as_of`` explicitly and never read the clock.
"""
