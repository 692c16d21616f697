"""tallyspark: reconcile projected ("flash") against actual daily figures on Spark.

The library is a set of functions from DataFrames to DataFrames. The feeds of
daily projections and actuals per location are de-duplicated (first delivery
wins), matched per (date, location_id), and turned into exact-decimal variances,
anomaly flags, reports, data-quality checks and idempotent loads.

Subpackages:

* ``sources``    explicit schemas, feed readers and the Parquet table store
* ``functions``  column expressions: exact rounding, ordering, display text
* ``operators``  the DataFrame operators (variance, reports, quality, ...)
* ``plans``      end-to-end jobs: bulk load, daily run, backfill, dashboard
* ``streaming``  Structured Streaming versions of ingest, alerts, validation
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
