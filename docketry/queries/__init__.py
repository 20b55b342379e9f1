"""Entry points that run each job and report against a directory of tables (see `docketry.sources.catalog`).

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that write use a new
scratch directory and return the output read back from it, giving a full dry run that leaves existing data unchanged.
Constants ending in `_SQL` hold the equivalent DuckDB queries used by the tests.
"""
