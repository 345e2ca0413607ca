"""Built-in queries over a directory of archived tables, each a function of ``(spark, data_dir)``.

Queries never write to ``data_dir``. Those that run a job stage its input in the cluster's shared scratch
directory, run the job there and return its output. Each query module has a companion ``*_sql`` module with
reference DuckDB SQL, which the tests use for expected results. Queries that timestamp their rows also take ``now``,
which defaults to the current UTC time.
"""
