"""Prebuilt jobs. Each takes a SparkSession and a directory of raw extracts and returns a DataFrame.

Jobs that persist data also take an output location. If it is omitted, they do a trial run in a new scratch directory.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
