"""Cohort analyses and data jobs.

Each public function takes ``(spark, data_dir)`` -- the folder holding the
cohort tables -- and returns a DataFrame.  Jobs that also write tables put
them under the session's workspace (``spark.checkpoint.dir``).  Where a
result can be stated in SQL, the module holds that SQL as a constant named
after what it computes; it runs on DuckDB over the same Parquet tables and
serves as an independent check of the Spark plan.
"""
