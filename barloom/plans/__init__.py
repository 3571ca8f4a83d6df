"""Ready-made jobs, each a function ``job(spark, data_dir, **options) -> DataFrame``.

Jobs that write data take an ``output`` directory, which defaults to a new directory under the session's
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
