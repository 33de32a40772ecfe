"""spanforge: distributed-trace and session analytics on Apache Spark.

The package turns raw span logs and query logs recorded by every node of an
analytical database cluster into a normalised trace table, attributes
sub-queries to the query that started them with a forward as-of join, and
answers the usual trace-explorer questions (span volume, traced queries,
slowest traces, the full span tree of one trace). It also covers session
analytics (users by their latest state), application spans sent by services,
exports in a tracing tool's wire shape, loaders, generators and Structured
Streaming ingest.

Layout:

* ``sources``   typed readers, table writers and data generators
* ``functions`` column expressions (hex ids, map updates, time buckets, ...)
* ``operators`` reusable relational building blocks (as-of join, tree
  resolution, interval union, frequent-items sketch)
* ``plans``     the jobs themselves, as ``DataFrame -> DataFrame`` functions
  plus ``run_*(spark, data_dir)`` entry points that read the tables
* ``streaming`` Structured Streaming jobs
"""

__all__ = ["config", "schemas", "session"]
