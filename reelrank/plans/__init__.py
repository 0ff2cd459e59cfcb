"""Complete jobs over a folder of the service's tables.

Every job is a function `(spark, base) -> DataFrame`, where `base` is the folder
holding `{table}.parquet`. Jobs that write results take an output folder too.
Where a job's answer can be stated in plain SQL, the SQL sits beside it as a
constant (`*_SQL`) over views named like the tables; the tests run it in DuckDB.
"""
