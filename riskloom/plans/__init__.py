"""Batch jobs that compose operators over the tables in a data directory.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write tables,
reports or models also take ``work_dir``; see ``riskloom.sources.workspace.Workspace``.

Jobs that can be expressed in plain SQL have a DuckDB reference query, ``<job>.sql``, next to their
code. The tests check that both produce the same result.
"""
