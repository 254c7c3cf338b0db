"""The four workloads: ``covid``, ``housing``, ``films`` and ``flights``.

Each module holds DataFrame-level functions (tables in, table out) and, for
every job, a function of ``(spark, base)`` that reads the input tables below
the folder ``base`` and returns the job's result as a lazy DataFrame.  Where a
job's result can be stated in SQL, the module also holds that SQL as a
constant named ``<JOB>_SQL``; the tests run it with DuckDB against the same
parquet files and compare.
"""
