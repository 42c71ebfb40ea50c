"""Reading the corpus tables and keeping intermediate results in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.sources.storage import fresh_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to shared storage and read back.

    Later steps then neither recompute it nor depend on the executors that made
    it, and Spark plans their joins from the files' measured size.
    """
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``frame``."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
