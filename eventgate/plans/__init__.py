"""Jobs: the ingest load and the queries over the claim tables.

Each query function takes ``(spark, data_dir)``, reads the tables it needs
from ``<data_dir>/<name>.parquet`` and returns a DataFrame. Jobs that write
(table loads, dead letters, streams) work in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
