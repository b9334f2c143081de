"""Jobs: each reads the input tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame, except
where a job's purpose is to write a table; those write it (under the shared
work folder unless a path is given) and return the written table.  Beside each
job is a DuckDB statement over the same tables, registered as views under
their names, that states what the job returns.
"""
