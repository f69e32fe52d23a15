"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

A job with an ``output`` argument also writes tables or files under that directory, or under a new
directory in ``spark.checkpoint.dir`` if none is given. The ``*_sql`` modules are reference
implementations in plain DuckDB SQL, used to verify the results independently.
"""
