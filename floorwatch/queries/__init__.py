"""Predefined queries over a directory of tables; each is a function of (spark, data_dir).

Jobs that write use scratch space and return their output, so the input directory is never modified.
Queries that can be expressed in plain SQL have a matching DuckDB statement named NAME_SQL, which
the tests use as the reference implementation.
"""
