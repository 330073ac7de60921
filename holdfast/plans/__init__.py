"""Named queries: predefined Spark plans over a directory of input tables.

Every query takes a SparkSession and the directory path, and returns a DataFrame; business
parameters are keyword arguments. Queries that write results take an ``output`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql.py`` with DuckDB reference SQL for its exact queries. The SQL
is written for clarity rather than speed, and the tests validate the Spark results against it.
"""
