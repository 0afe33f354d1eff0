"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in ``sources.inputs``. By default, queries that write output
use a new location in the shared directory. If ``tables`` is set to a directory, a query writes there
under its own name and resumes from previous runs. Replays always start from scratch; see
``streaming.wiring``.

The ``*_SQL`` constant next to each query is the equivalent DuckDB SQL over the input tables. The
tests check each query's result against this reference SQL.
"""
