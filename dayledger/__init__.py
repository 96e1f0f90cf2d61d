"""dayledger: daily data pipelines on Spark.

Currency-converted price statistics by day and place, typed JSON loads into
tables, database snapshots to Parquet, date-partitioned feed ingestion with
backfill and daily digests, job outcomes from recorded submit logs, scheduler
log analytics and sampled estimates over tables.

Layout:

* ``functions``  Column -> Column building blocks (dates, rates, JSON rules,
  log-line patterns, sampling draws).
* ``operators``  DataFrame -> DataFrame steps (pricing, conforming, feeds,
  job logs, scheduler log, sales analytics, approximations, sampling).
* ``sources``    readers and writers at the edges (JSON, text, JDBC, Parquet,
  catalog tables, date-partitioned landings).
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``plans``      end-to-end jobs and reports over a folder of tables.
"""

__version__ = "0.1.0"
