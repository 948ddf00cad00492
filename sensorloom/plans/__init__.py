"""Runnable jobs: each reads a data directory, applies operators, and returns a DataFrame.

Every job takes `(spark, data_dir)`. Jobs that write tables also take `out_dir`, which defaults to a
new directory under `spark.checkpoint.dir`. They return their main table, read back from storage,
or a report on it.

A `*_SQL` constant next to a job is its reference query in plain DuckDB SQL, not designed to scale.
The tests compare the two results.
"""
