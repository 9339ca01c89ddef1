"""Built-in queries over a data directory, each a function of `(spark, data_dir)`.

Queries run the jobs and operators with default settings and return flat DataFrames, with each
itemset formatted as a string of items in code-point order. Queries that write files or tables also
take an `output` directory, which defaults to a new one under `spark.checkpoint.dir`. When rerun
with the same directory, a batch job overwrites its results and a stream resumes where it stopped.

Each module has a companion `_sql` module with equivalent queries in plain DuckDB SQL. The tests
compare the two.
"""
