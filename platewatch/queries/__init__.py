"""Ready-to-run queries over a dataset directory that stores each table as `NAME.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data use a new
directory under `spark.checkpoint.dir`, so the input dataset is never modified.

Queries expressible in SQL have a matching `*_SQL` constant in DuckDB's dialect. This reference
query defines the expected result, not the execution plan, and tests compare the output against it.
"""
