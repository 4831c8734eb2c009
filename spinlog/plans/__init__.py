"""Jobs and reports.

Each has two entry points: a library function that takes DataFrames, stores and paths, and a named query that takes
``(spark, data_dir)`` and runs it on a data directory. Named queries that write data use scratch space. When a named
query can be expressed in SQL, a ``.sql`` file of the same name next to the code holds the DuckDB equivalent.
"""
