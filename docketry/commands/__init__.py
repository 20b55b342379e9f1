"""Entry points that take paths or URIs. Each is a subcommand of `python -m docketry` and callable from Python.

Files and archives are read from a directory or, if the path ends in `.parquet`, from a packed table. A
dataset is anything that `open_dataset` can read. Years are listed explicitly or given as `all`.
"""
