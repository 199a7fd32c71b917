"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that also write tables or files take an ``output`` directory, which defaults to a new path
under the shared checkpoint directory. Sets in results are formatted as space-separated items in
ascending order. The ``*_sql`` modules hold equivalent DuckDB SQL, used as the reference in tests.
"""
