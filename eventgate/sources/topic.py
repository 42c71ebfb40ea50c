"""The claim topic as a batch or streaming DataFrame with Kafka's source schema.

``format="kafka"`` reads a broker (the Kafka connector must be installed);
``format="parquet"`` reads a folder of Parquet files holding the same columns,
which is how topic dumps and the test fixtures are stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import claims

# The setting for how many rows Spark samples for each range of a range partitioning.
RANGE_SAMPLE = "spark.sql.execution.rangeExchange.sampleSizePerPartition"


@dataclass(frozen=True)
class TopicSource:
    """Where the topic is read from: a Parquet folder (default) or a Kafka topic."""

    location: str
    topic: str = claims.TOPIC
    format: str = "parquet"
    options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Bounded read of the whole topic, earliest to latest, with the declared schema."""
    if source.format == "kafka":
        return (
            spark.read.format("kafka")
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", "false")
            .options(**source.options)
            .load()
            .select(*claims.TOPIC_SCHEMA.fieldNames())
        )
    return spread(spark.read.schema(claims.TOPIC_SCHEMA).options(**source.options).parquet(source.location))


def spread(rows: DataFrame) -> DataFrame:
    """Round-robin a scan of fewer tasks than there are cores.

    A small topic dump is one or two row groups, and a row group is read by a single
    task, however many splits its file has. That would leave the decoding to one
    core. Larger inputs pass through without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def read_topic_stream(spark: SparkSession, source: TopicSource, max_rows_per_batch: int) -> DataFrame:
    """Streaming read from the earliest position in capped micro-batches; offset gaps are tolerated.

    On Kafka the cap is ``maxOffsetsPerTrigger``. On files each micro-batch takes
    one file, so the folder must hold files of at most ``max_rows_per_batch``
    rows (``stage_topic_files`` writes them so).
    """
    if source.format == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(max_rows_per_batch))
            .option("failOnDataLoss", "false")
            .options(**source.options)
            .load()
            .select(*claims.TOPIC_SCHEMA.fieldNames())
        )
    return (
        spark.readStream.schema(claims.TOPIC_SCHEMA)
        .option("maxFilesPerTrigger", "1")
        .options(**source.options)
        .parquet(source.location)
    )


def stage_topic_files(topic: DataFrame, location: str, max_rows_per_file: int) -> TopicSource:
    """Write a topic dump as Parquet files of at most ``max_rows_per_file`` rows each.

    Rows are range-partitioned by ``(partition, offset)``, so files, and the
    micro-batches read from them, follow the topic's order. Spark estimates the
    bounds from a sample. It is made large enough for files a twelfth below the
    cap; a range that still exceeds it leaves a second file of a few rows.
    """
    conf = topic.sparkSession.conf
    usual = conf.get(RANGE_SAMPLE)
    ranges = max(1, -(-topic.count() * 12 // (max_rows_per_file * 11)))
    ordered = topic.repartitionByRange(ranges, "partition", "offset").sortWithinPartitions("partition", "offset")
    conf.set(RANGE_SAMPLE, "1000")
    try:
        ordered.write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file).parquet(location)
    finally:
        conf.set(RANGE_SAMPLE, usual)
    return TopicSource(location)


def write_topic(records: DataFrame, location: str, topic: str, format: str = "parquet", options: dict | None = None) -> None:
    """Publish ``key``, ``value`` and ``partition`` rows to a topic.

    On Kafka the producer honours the given partition. On files the rows are
    appended under ``partition=<n>`` folders; each task writes its own rows,
    so a partition holding a hot key is not funnelled through one task.
    """
    rows = records.select("key", "value", F.lit(topic).alias("topic"), "partition")
    if format == "kafka":
        rows.write.format("kafka").options(**(options or {})).save()
        return
    rows.write.mode("append").partitionBy("partition").parquet(location)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read back records written by ``write_topic`` to files."""
    return spark.read.schema("key binary, value binary, topic string, partition int").parquet(location)
