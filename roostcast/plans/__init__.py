"""Predefined queries and jobs over a directory of input tables, each a function of ``(spark, data_dir)``.

Jobs that write also accept ``work_dir``. If it is set, outputs and progress are persisted there and later calls
resume from them; otherwise a temporary directory is used.

A ``<NAME>_SQL`` constant next to a function holds the equivalent DuckDB reference query, written for clarity
rather than scale. The tests compare the two.
"""
