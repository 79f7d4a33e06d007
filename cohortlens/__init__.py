"""cohortlens: Spark jobs for a longitudinal maternal-health cohort.

The library is organised in layers:

* ``sources``   -- declared table schemas, scans, and the sinks that write
  versioned, partitioned or clustered tables into a shared workspace.
* ``functions`` -- Column expressions (text clean-up, dates, rounding,
  hashing-based randomness, JSON access).  All run inside the JVM.
* ``operators`` -- reusable DataFrame operators: dedup, change replay,
  aggregates, scalable windows, top-k, profiling.
* ``plans``     -- the cohort analyses and data jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- the Structured Streaming version of the change-feed job.
"""

__version__ = "0.1.0"
