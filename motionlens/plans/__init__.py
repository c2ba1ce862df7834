"""Complete jobs: each reads named tables from a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame.
"""
