"""Clickstream analytics for an online shop, built on Spark.

Events flow from a message topic into a day-partitioned Parquet lake, are loaded
(optionally amplified) into a day-partitioned fact table, and are summarised in a
mergeable day-by-category rollup that answers active users, funnel conversion and
revenue questions.  Audits check for duplicates, lost rows and unloadable days.

Subpackages:

* ``functions`` -- schemas and column expressions shared by every job.
* ``sources`` -- readers and writers: topic records, lake, fact table, rollup
  store, snapshots and JDBC export.
* ``operators`` -- DataFrame-to-DataFrame transformations: decoding, fact
  projection, amplification, rollup building and merging, metrics and audits.
* ``plans`` -- end-to-end batch jobs (day loads, backfills, rebuilds) and the
  report entry points that run a job over a folder of shop tables.
* ``streaming`` -- Structured Streaming jobs: topic ingest into the lake and
  incremental rollups fed by micro-batches.
"""
