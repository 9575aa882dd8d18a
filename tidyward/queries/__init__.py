"""Built-in jobs and reports. Each takes a SparkSession and the directory containing the raw tables.

Jobs that write output accept ``output_dir``, which defaults to a new subdirectory of the cluster's shared directory.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
