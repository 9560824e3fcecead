"""Job entry points. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with plain DuckDB reference
queries, which the tests compare the job results against.
"""
