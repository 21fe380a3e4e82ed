"""Job entry points that read from a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output use a new directory under `spark.checkpoint.dir`. Each module has a companion `*_sql.py`
with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
