"""Built-in queries. Each takes a SparkSession and a directory of input datasets, and returns a DataFrame.

A query that runs a job writes to a new lake in the cluster's shared directory and reads its result
from the output tables; it never modifies the input datasets. The ``sql`` directory holds equivalent
DuckDB SQL for many of the queries, as an independent check.
"""
