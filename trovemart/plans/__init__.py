"""Predefined jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that persist tables take ``store_dir``, the directory of a :class:`~trovemart.sources.store.Store`; if omitted,
they use a temporary store in the shared checkpoint directory. Binary IDs are returned as uppercase hex. Each
``NAME_sql`` module holds DuckDB reference queries for the module ``NAME``, which the tests compare the jobs against.
"""
