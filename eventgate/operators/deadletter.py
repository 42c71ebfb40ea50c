"""Dead-letter records: build them, read them back, replay them and summarise them.

A dead-letter record is a JSON object with the rejected row's error codes,
its original bytes as unwrapped base64, its position in the source topic, the
topic and the failure time. Replaying a record gives back the exact bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.functions import clock
from eventgate.functions.json_text import object_fields
from eventgate.operators import ranking

RECORD_FIELDS = ["errors", "raw_value_b64", "kafka_partition", "kafka_offset", "source_topic", "failed_at"]
RECORD_SCHEMA = (
    "errors array<string>, raw_value_b64 string, kafka_partition int, kafka_offset bigint, "
    "source_topic string, failed_at timestamp"
)
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def base64_unwrapped(value: Column) -> Column:
    """Standard base64 text without the line breaks Spark's ``base64`` may insert."""
    return F.regexp_replace(F.base64(value), "[\\r\\n]", "")


def to_records(rejected: DataFrame, as_of: dt.datetime | str, topic_column: str = "topic") -> DataFrame:
    """One dead-letter record per rejected row, with ``failed_at`` set to the load's run time."""
    return rejected.select(
        F.col("errors"),
        base64_unwrapped(F.col("raw_value")).alias("raw_value_b64"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col(topic_column).alias("source_topic"),
        clock.timestamp_lit(as_of).alias("failed_at"),
    )


def record_json(records: DataFrame) -> Column:
    """The record as one JSON object text; ``failed_at`` as ISO-8601 UTC with milliseconds."""
    return F.to_json(F.struct(*RECORD_FIELDS), JSON_OPTIONS)


def record_of(text: Column) -> Column:
    """A dead-letter record's fields; null when the text is not one JSON object.

    Each field is read by itself, so one that is missing or unreadable is null
    and takes no other with it.
    """
    kinds = [field.strip().split(" ") for field in RECORD_SCHEMA.split(",")]
    parsed = object_fields(text, ", ".join(f"{name} variant" for name, _ in kinds))
    read = [
        F.try_variant_get(parsed[name], "$", "string" if kind == "timestamp" else kind).try_cast(kind).alias(name)
        for name, kind in kinds
    ]
    return F.when(parsed.isNotNull(), F.struct(*read))


def parse_records(topic_rows: DataFrame) -> DataFrame:
    """Dead-letter topic rows with their JSON value parsed; rows that are not objects are dropped."""
    parsed = record_of(F.col("value").cast("string"))
    return topic_rows.withColumn("record", parsed).where(F.col("record").isNotNull())


def peek(topic_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` dead letters with the lowest ``(partition, offset)``, decoded, in that order."""
    parsed = record_of(F.col("value").cast("string"))
    return (
        topic_rows.select(
            F.col("partition").alias("dlq_partition"),
            F.col("offset").alias("dlq_offset"),
            parsed.alias("r"),
        )
        .orderBy("dlq_partition", "dlq_offset")
        .limit(n)
        .select(
            "dlq_partition",
            "dlq_offset",
            *[F.col("r").getField(f).alias(f) for f in RECORD_FIELDS if f != "raw_value_b64"],
        )
    )


def replay(topic_rows: DataFrame) -> DataFrame:
    """Source rows rebuilt from dead letters: original bytes, topic and position.

    Wrapped (CRLF every 76 characters) and unwrapped base64 give the same bytes.
    """
    rec = F.col("record")
    b64 = F.regexp_replace(rec.getField("raw_value_b64"), "[\\r\\n]", "")
    return parse_records(topic_rows).select(
        F.try_to_binary(b64, F.lit("base64")).alias("value"),
        rec.getField("source_topic").alias("topic"),
        rec.getField("kafka_partition").alias("partition"),
        rec.getField("kafka_offset").alias("offset"),
    )


def share(checked: DataFrame) -> DataFrame:
    """Input rows, rejected rows and the rejected share of one load, in one pass."""
    return checked.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.size("errors") > 0).alias("dead_lettered"),
    ).select(
        "input_rows",
        "dead_lettered",
        F.when(F.col("input_rows") > 0, F.col("dead_lettered") / F.col("input_rows")).alias("dead_share"),
    )


def code_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per error code; a row counts once for each of its codes."""
    return (
        rejected.select(F.explode(F.array_distinct("errors")).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def topic_code_counts(topic_rows: DataFrame) -> DataFrame:
    """Per code of an existing dead-letter topic: records, and distinct frames whose latest record has it.

    The latest record of a frame has the highest ``failed_at``, then the highest
    own offset; retried batches wrote older copies before it.
    """
    rec = F.col("record")
    records = parse_records(topic_rows).where(rec.getField("errors").isNotNull()).select(
        rec.getField("errors").alias("errors"),
        rec.getField("kafka_partition").alias("kp"),
        rec.getField("kafka_offset").alias("ko"),
        rec.getField("failed_at").alias("failed_at"),
        F.col("offset"),
    )
    per_record = (
        records.select(F.explode(F.array_distinct("errors")).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    latest = records.groupBy("kp", "ko").agg(
        F.max_by("errors", F.struct("failed_at", "offset")).alias("errors")
    )
    per_frame = (
        latest.select(F.explode(F.array_distinct("errors")).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("frames"))
    )
    return per_record.join(per_frame, "code", "left").select(
        "code", "records", F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames")
    )


def waiting_ages(topic_rows: DataFrame, loaded: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per error code, how long the dead-lettered frames that were not loaded since have been waiting at ``as_of``.

    Records of one position in the source topic are one frame: it failed at the earliest
    ``failed_at`` and has the codes of the latest record. ``loaded`` (kafka_partition,
    kafka_offset, ingested_at) lists what was loaded and when; only a load at or after the
    failure ends the wait. Ages are whole seconds; the median is the smallest age that at
    least half of the frames do not exceed.
    """
    position = ["kafka_partition", "kafka_offset"]
    records = parse_records(topic_rows).select("record.*", "offset").dropna(subset=["errors", *position, "failed_at"])
    frames = records.groupBy(*position).agg(
        F.min("failed_at").alias("failed_at"), F.max_by("errors", F.struct("failed_at", "offset")).alias("errors")
    )
    last_load = loaded.groupBy(*position).agg(F.max("ingested_at").alias("loaded_at"))
    waiting = frames.join(last_load, position, "left").where(F.col("loaded_at").isNull() | (F.col("loaded_at") < F.col("failed_at")))
    age = F.unix_seconds(clock.timestamp_lit(as_of)) - F.unix_seconds("failed_at")
    ages = waiting.select(F.explode(F.array_distinct("errors")).alias("code"), age.alias("age"))
    oldest = ages.groupBy("code").agg(F.count(F.lit(1)).alias("frames"), F.max("age").alias("oldest_age"))
    # A frame can carry a null code; it is a code like any other.
    median = ranking.percentiles(ages, ["code"], "age", {"median_age": 50}).withColumnRenamed("code", "of")
    return oldest.join(median, F.col("code").eqNullSafe(F.col("of"))).select("code", "frames", "oldest_age", "median_age")
