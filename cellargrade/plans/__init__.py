"""The batch jobs and reports.

Each named job takes a session and the folder of tables, and returns a DataFrame. Those that write
also take a ``work_dir``: give the same one again to rerun or resume. A ``*_sql`` module beside
the jobs states their results independently, in DuckDB's SQL, for the tests to compare with.
"""
