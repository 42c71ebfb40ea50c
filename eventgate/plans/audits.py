"""Comparing the event table with the topic that it was loaded from, and loading parts of it again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.operators import contracts, deadletter, frames, route
from eventgate.plans import common, loads
from eventgate.sources import storage
from eventgate.sources.deadletters import DeadLetterSink

POSITION = ["kafka_partition", "kafka_offset"]
REDO_SINCE = dt.datetime(2026, 3, 1, 18, tzinfo=dt.timezone.utc)


def frames_at(topic: DataFrame, positions: DataFrame) -> DataFrame:
    """The topic rows at the given positions (kafka_partition, kafka_offset), repeats included."""
    return topic.join(positions.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")), ["partition", "offset"], "left_semi")


def differing_rows(table: DataFrame, decoded: DataFrame) -> DataFrame:
    """Table rows that disagree with the frame at their position, and in which event columns.

    ``decoded`` has one row per position; a null payload is a frame that does not decode
    (``decoded`` is then false and ``differing`` empty). Null equals null and NaN equals NaN.
    """
    event = frames.payload_field
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(event(c)), F.lit(c)) for c in claims.EVENT_FIELDS]))
    readable = F.col("payload").isNotNull()
    compared = table.join(decoded.select(*POSITION, "payload"), POSITION).select(
        claims.KEY, *POSITION, "commit_id", readable.alias("decoded"), F.when(readable, differs).otherwise(F.array().cast("array<string>")).alias("differing")
    )
    return compared.where(~F.col("decoded") | (F.size("differing") > 0))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-table rows that differ from the event in the frame they claim to come from, with the differing columns.

    Only the frames that table rows point at are moved and decoded, each under its own
    registered version.
    """
    table, reg = common.event_table(spark, data_dir), common.registry(spark, data_dir)
    named = frames_at(common.topic(spark, data_dir), table).dropDuplicates(["partition", "offset"])
    latest = contracts.pin_latest(reg, claims.SUBJECT)
    return differing_rows(table, frames.decode_frames(named, latest, contracts.versions(reg, claims.SUBJECT)))


def load_redo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take back what was loaded since a given time and load the same deliveries again; returns the table afterwards.

    Rows whose frame the topic no longer holds stay. Removal and reload become visible
    together; until then the table is as it was.
    """
    table = loads.table_over_events(spark, data_dir, "load-redo")
    settings = loads.run_settings(spark, data_dir, None, multi_version=True)
    topic = common.topic(spark, data_dir)
    held = topic.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
    rows, late = table.stored(), F.col("ingested_at") >= F.lit(REDO_SINCE)
    removed = rows.where(late).join(held, POSITION, "left_semi").select(*POSITION).distinct().checkpoint()
    stay = rows.where(~late).unionByName(rows.where(late).join(removed, POSITION, "left_anti"))

    checked = frames.check_topic(frames_at(topic, removed), settings.contract, claims.RULES, settings.as_of, settings.writers).checkpoint()
    commit_id = table.next_commit_id()
    sink = DeadLetterSink(spark, storage.fresh_folder(spark, "load-redo-dlq")).create_if_absent()
    sink.write(deadletter.to_records(route.route_invalid(checked), settings.as_of), commit_id)
    commit = F.lit(commit_id).cast("bigint")
    again = loads.new_rows(loads.table_rows(checked, settings.as_of), stay.select(claims.KEY))
    table.rewrite(stay.unionByName(again.withColumns({"commit_id": commit, "load_id": commit})))
    return table.read()
