"""Ready-to-run queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write tables also take ``output``, the warehouse directory, which defaults to a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides reference DuckDB SQL for
the corresponding Spark module, and the tests validate the Spark plans against it.
"""
