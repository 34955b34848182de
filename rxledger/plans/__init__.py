"""Jobs: read the tables of a data folder, run the operators, write reports.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that write reports or stores put
them under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""
