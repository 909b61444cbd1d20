"""Jobs and reports, grouped by domain.

Each is a function of ``(spark, data_dir)`` that reads its input tables from ``data_dir`` and returns its
result. Jobs that write output also take ``output_dir``, which defaults to the shared scratch directory. The
``sql`` folders hold DuckDB reference queries for the exact results, which the tests compare with the Spark output.
"""
