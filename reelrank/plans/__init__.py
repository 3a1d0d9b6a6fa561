"""Job definitions. Each job takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each job module has a matching `_sql` module with the DuckDB reference queries used by the tests.
"""
