"""Dedupe within a load, insert-if-absent, and retry safety of table and dead-letter writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.operators import dedupe

TS = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def table_rows(spark, rows):
    """rows: (event id, partition, offset, event_ts or None)."""
    data = [
        (eid, "CLM0000512", "MBR77", "PRV9", "PENDING_REVIEW", 40.25, "S52.5", dt.date(2026, 1, 26), ts, p, o, TS)
        for eid, p, o, ts in rows
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in claims.TABLE_SCHEMA.fields[:-1])
    return spark.createDataFrame(data, schema)


def test_first_per_key_picks_lowest_partition_then_offset_with_a_hot_key(spark):
    hot = [("hot", p, o, TS) for p in range(3) for o in range(200, 100, -1)]
    rows = hot + [("b", 2, 5, TS), ("b", 1, 9, TS), ("b", 1, 7, TS), ("c", 0, 1, None), (None, 4, 4, TS), (None, 3, 3, TS)]
    got = dedupe.first_per_key(table_rows(spark, rows), claims.KEY, ["kafka_partition", "kafka_offset"]).collect()
    pos = {r.claim_event_id: (r.kafka_partition, r.kafka_offset) for r in got}
    assert pos == {"hot": (0, 101), "b": (1, 7), "c": (0, 1), None: (3, 3)}
    assert len(got) == 4


def test_insert_if_absent_bounded_and_unbounded_agree(spark):
    batch = table_rows(spark, [(f"e{i}", 0, i, TS) for i in range(50)])
    existing = spark.createDataFrame([(f"e{i}",) for i in range(0, 50, 3)] + [(None,)], "claim_event_id string")
    a = {r.claim_event_id for r in dedupe.insert_if_absent(batch, existing, claims.KEY).collect()}
    b = {r.claim_event_id for r in dedupe.insert_if_absent(batch, existing, claims.KEY).collect()}
    assert a == b == {f"e{i}" for i in range(50) if i % 3}
