"""Comparing the table with its source, redoing loads, and runs that stop or change contract midway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.plans import audits, common, loads

TS = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
EVENT = {"claim_event_id": "e1", "claim_id": "c", "member_id": "m", "provider_id": None, "claim_status": "DENIED",
         "claim_amount": float("nan"), "diagnosis_code": "A00", "service_date": dt.date(2026, 3, 1), "event_ts": TS}


def test_differing_rows(spark):
    # Made-up rows at offsets 0 to 5; the frame at offset 3 does not decode and offset 5 has none.
    changes = [{}, {"provider_id": "p"}, {"claim_amount": 1.0, "claim_event_id": None}, {}, {"member_id": "M"}, {}]
    rows = [(*{**EVENT, **change}.values(), 0, k, TS, 7) for k, change in enumerate(changes)]
    table = spark.createDataFrame([*rows, rows[1]], claims.TABLE_SCHEMA)
    frames = spark.createDataFrame([(0, k, None if k == 3 else tuple(EVENT.values())) for k in range(5)],
                                   f"kafka_partition int, kafka_offset bigint, payload {claims.EVENT_SCHEMA.simpleString()}")
    got = sorted((r.kafka_offset, r.decoded, r.differing) for r in audits.differing_rows(table, frames).collect())
    assert got == [(1, True, ["provider_id"]), (1, True, ["provider_id"]), (2, True, ["claim_event_id", "claim_amount"]), (3, False, []), (4, True, ["member_id"])]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_covers_rows_with_a_frame(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    table, topic = common.event_table(spark, data_dir), common.topic(spark, data_dir)
    at = {(r.partition, r.offset) for r in topic.select("partition", "offset").collect()}
    found = audits.source_audit(spark, data_dir).collect()
    assert all((r.kafka_partition, r.kafka_offset) in at and (r.differing or not r.decoded) for r in found)
    named = [r for r in table.collect() if (r.kafka_partition, r.kafka_offset) in at]
    assert len(found) <= len(named)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_redo_replaces_late_rows_alone(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    before, after = common.event_table(spark, data_dir), audits.load_redo(spark, data_dir)
    topic = common.topic(spark, data_dir).select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
    removed = before.where(F.col("ingested_at") >= F.lit(audits.REDO_SINCE)).join(topic, audits.POSITION, "left_semi").select(before.columns)
    stay = before.exceptAll(removed)
    new = after.exceptAll(stay)
    assert stay.exceptAll(after).count() == 0 and new.select("commit_id").distinct().count() <= 1
    frames = {(r.kafka_partition, r.kafka_offset) for r in removed.select(*audits.POSITION).collect()}
    held = {r[0] for r in stay.select(claims.KEY).collect()}
    rows = new.collect()
    assert all((r.kafka_partition, r.kafka_offset) in frames and r.claim_event_id not in held for r in rows)
    assert len({r.claim_event_id for r in rows}) == len(rows)
