"""bramble: DataFrame-in, DataFrame-out analytics on Apache Spark.

Subpackages:

* ``sources``   -- readers for tables and raw line formats, and sinks.
* ``functions`` -- Column-returning helpers (tokenising, vector maths, Hamming).
* ``operators`` -- the analytic operators: relational questions, graphs, text
  features, neighbours, model fitting, count tensors, character models.
* ``plans``     -- end-to-end jobs over a folder of Parquet tables, one
  function ``job(spark, tables_dir)`` per report.
* ``streaming`` -- Structured Streaming ingest and roll-up jobs.
"""

from bramble.session import get_spark, work_dir

__all__ = ["get_spark", "work_dir"]
