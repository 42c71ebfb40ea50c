"""Shared inputs of the claim jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate import claims
from eventgate.operators import contracts, frames
from eventgate.sources.topic import TopicSource, read_topic

# Run time of the loads over the claim tables: one instant for every rule,
# stamp and horizon of a load.
RUN_AS_OF = "2026-03-03T00:00:00+00:00"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim topic dump, read with the topic source schema."""
    return read_topic(spark, TopicSource(f"{data_dir.rstrip('/')}/claim_frames.parquet"))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract table (registered schema versions)."""
    return read(spark, data_dir, "schema_versions")


def pinned(spark: SparkSession, data_dir: str) -> contracts.Contract:
    """The latest claim contract, pinned for one job."""
    return contracts.pin_latest(registry(spark, data_dir), claims.SUBJECT)


def checked(spark: SparkSession, data_dir: str, as_of: str = RUN_AS_OF, multi_version: bool = False) -> DataFrame:
    """Every topic row decoded under the pinned contract, validated, with its error list."""
    reg = registry(spark, data_dir)
    contract = contracts.pin_latest(reg, claims.SUBJECT)
    writers = contracts.versions(reg, claims.SUBJECT) if multi_version else None
    return frames.check_topic(topic(spark, data_dir), contract, claims.RULES, as_of, writers)


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table as given, read with its declared schema."""
    return spark.read.schema(claims.TABLE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/claim_events.parquet")
