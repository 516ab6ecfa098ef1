"""Analytics jobs, one package per subject area.

In each package, the job modules take DataFrames, ``queries`` runs them on a directory of stored tables, and
``spec_sql`` defines the expected results in plain DuckDB SQL for the tests.
"""
