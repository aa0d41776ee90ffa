"""Named queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds DuckDB equivalents of its sibling module's queries, which the tests use
as a reference.
"""
