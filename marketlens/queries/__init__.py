"""Built-in queries. Each takes a SparkSession and the input tables folder, and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To choose the location, call
the job in ``plans`` or ``streaming``, or pass ``output_dir`` to a query that writes more than it
returns. Each module has a companion ``*_sql`` module that defines its expected results in DuckDB SQL.
"""
