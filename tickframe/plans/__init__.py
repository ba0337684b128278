"""Predefined query plans, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables defined in ``tickframe.sources.tables.SCHEMAS``. A plan runs
operators and jobs on those tables with the default settings. Job output is written to a new
directory under ``spark.checkpoint.dir``; call the job directly to set the path or other options.

The ``*_sql`` modules provide equivalent DuckDB SQL queries to validate the results independently.
"""
