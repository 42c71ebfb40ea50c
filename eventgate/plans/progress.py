"""Throughput summaries over the streaming jobs' progress logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.operators import progress
from eventgate.plans import common


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.parse_lines(common.read(spark, data_dir, "progress_lines"))


def _per_log(spark: SparkSession, data_dir: str, found: DataFrame) -> DataFrame:
    """``found`` with a row for every log, also those without a batch."""
    return common.read(spark, data_dir, "progress_lines").select("log_name").distinct().join(found, "log_name", "left")


def progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per progress log: batches, busy batches and total input rows."""
    counts = progress.batch_counts(_batches(spark, data_dir))
    return _per_log(spark, data_dir, counts).fillna(0, ["batches", "busy_batches"])


def progress_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per progress log: median, maximum and p90 of the processing rate of busy batches."""
    return _per_log(spark, data_dir, progress.rate_stats(_batches(spark, data_dir)))


def progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per progress log: batch counts and rate statistics together."""
    batches = _batches(spark, data_dir).drop("duration_ms").checkpoint()
    return _per_log(spark, data_dir, progress.summary(batches)).fillna(0, ["batches", "busy_batches"])


def progress_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per progress log and phase of a micro-batch: entries, total and slow-end time, and share of the batch time."""
    return progress.phases(_batches(spark, data_dir))
