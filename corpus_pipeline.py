"""A corpus pipeline: quality rules, exact copies, near copies, source mix and token counts.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before kept. Between stages the documents are written to shared storage, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.llm import bpe, exact_copies, line_rules, mixing, ngram_join
from eventgate.llm.tables import documents, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return line_rules.clean(docs)


def exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return ngram_join.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.repeat_by_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [("quality rules", quality), ("exact copies", exact), ("near copies", near), ("source mix", mixed), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, one after the other."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
