"""Publishing jobs: encode table rows as framed Avro and key them onto topic partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.functions import avro
from eventgate.operators import contracts, frames, publish
from eventgate.plans import common
from eventgate.sources import storage, topic as topics


def wire_values(rows: DataFrame, contract: contracts.Contract) -> tuple[list[Column], Column]:
    """The contract's fields in schema order, in wire units, and a row filter.

    Enum symbols become their index, dates days since the epoch and timestamps
    whole milliseconds (microseconds for ``timestamp-micros``). A field the
    rows lack is null. The filter keeps rows whose required fields are all
    present and whose enum values are symbols of the contract.
    """
    schema = avro.parse(contract.schema_json)
    values, keep = [], None
    for field in schema["fields"]:
        node = field["type"]
        nullable = node["type"] == "union"
        if nullable:
            node = next(b for b in node["branches"] if b["type"] != "null")
        col = F.col(field["name"]) if field["name"] in rows.columns else F.lit(None)
        logical = node.get("logical")
        if node["type"] == "enum":
            col = F.array_position(F.array(*[F.lit(s) for s in node["symbols"]]), col) - 1
            cond = (col.isNull() | (col >= 0)) if nullable else (col >= 0)
            keep = cond if keep is None else keep & cond
        elif logical == "date":
            col = F.unix_date(col)
        elif logical == "timestamp-millis":
            col = F.unix_millis(col)
        elif logical == "timestamp-micros":
            col = F.unix_micros(col)
        if not nullable:
            keep = col.isNotNull() if keep is None else keep & col.isNotNull()
        values.append(col.alias(field["name"]))
    return values, F.lit(True) if keep is None else keep


def encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table rows the latest contract can hold, with their framed value."""
    contract = common.pinned(spark, data_dir)
    rows = common.event_table(spark, data_dir)
    values, keep = wire_values(rows, contract)
    return rows.where(keep).select(
        "claim_event_id",
        "member_id",
        "kafka_partition",
        "kafka_offset",
        frames.encode_records(rows, contract, values).alias("value"),
    )


def frame_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows encoded as framed Avro under the latest registered contract."""
    return encoded(spark, data_dir).select("claim_event_id", "kafka_partition", "kafka_offset", "value")


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each framed record with a topic partition chosen from its member key alone."""
    rows = common.topic(spark, data_dir)
    part = publish.partition_for_key(F.col("key"), claims.TOPIC_PARTITIONS, spread=F.col("value"))
    return rows.select("key", "value", part.alias("partition"))


def claim_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the table's rows, key them by member and publish them to the claim topic."""
    rows = encoded(spark, data_dir).select(F.encode("member_id", "UTF-8").alias("key"), "value")
    keyed = rows.select(
        "key", "value", publish.partition_for_key(F.col("key"), claims.TOPIC_PARTITIONS, F.col("value")).alias("partition")
    )
    location = storage.fresh_folder(spark, "claim-topic")
    topics.write_topic(keyed, location, claims.TOPIC)
    return topics.read_published(spark, location).select("key", "value", "topic", "partition")


# The busiest member keys of the topic and their share of all rows (DuckDB).
MEMBER_SKEW_SQL = """
WITH t AS (SELECT count(*) AS total FROM claim_frames)
SELECT decode(key) AS member_key, CAST(count(*) AS BIGINT) AS topic_rows,
       count(*) / any_value(t.total) AS share, CAST(count(DISTINCT "partition") AS BIGINT) AS partitions
FROM claim_frames, t
WHERE key IS NOT NULL
GROUP BY key
ORDER BY topic_rows DESC, member_key
LIMIT 10
"""


def member_skew(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` member keys by topic rows, their share of all rows and how many partitions hold them.

    Shows the hot keys that load one topic partition and one dedupe group
    more than the rest; a key in more than one partition means a publisher
    did not key by member.
    """
    rows = common.topic(spark, data_dir)
    total = rows.count()
    per_key = (
        rows.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("topic_rows"), F.count_distinct("partition").alias("partitions"))
    )
    return (
        per_key.select(
            F.col("key").cast("string").alias("member_key"),
            "topic_rows",
            (F.col("topic_rows") / F.lit(max(total, 1))).alias("share"),
            "partitions",
        )
        .orderBy(F.desc("topic_rows"), "member_key")
        .limit(top)
    )
