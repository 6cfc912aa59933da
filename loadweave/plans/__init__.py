"""Spark jobs. Each takes a session and a data directory, and returns its main result as a DataFrame.

Jobs that write tables or models also take ``output_dir``. If it is omitted, they write to a scratch
directory that exists for the lifetime of the application. The ``*_sql`` modules are independent
reference implementations in DuckDB SQL; the tests compare their results with Spark's.
"""
