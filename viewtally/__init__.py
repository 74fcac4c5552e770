"""viewtally: ad-view reporting on Apache Spark.

Decodes and validates streams of ad-view messages, enriches them from a
changing campaign table, computes view counts and average viewing time per
campaign key and minute with explicit handling of late data, and stores the
results as Parquet. The same DataFrame operators serve batch backfills and
restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
