"""Named queries.

Each query takes a SparkSession and the input table directory, and returns a DataFrame. Queries that write
output also take ``output_dir``; without it, their output lasts only as long as the application.

Each ``*_sql`` module contains unoptimized DuckDB reference SQL for the corresponding query module.
The tests compare query results against this SQL.
"""
