"""Jobs and reports for the safety office, built from the generic operators.

Each module contains up to three kinds of function:

- transformations, such as `build_register`, which take DataFrames and return a DataFrame;
- jobs, named `run_*`, which read from input paths, write their results under an `output` directory
  and return their main table;
- reports, which take `(spark, data_dir)` and read the tables in that directory. A report backed by
  a job runs it in a new directory under `spark.checkpoint.dir`.

Each `*_sql` module provides DuckDB reference queries to independently validate the results of the
corresponding PySpark module.
"""
