"""Frame cases through the Spark operators: header, id, body, and the encode-decode law."""


import pytest
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.operators import contracts, frames
from eventgate.plans.publishing import wire_values
from tests.test_avro import GOLDEN_V1, STATUS_AT

SUBJECT = "claims.events-value"


@pytest.fixture(scope="module")
def pinned_v1(registry_texts):
    return contracts.Contract(SUBJECT, 1, 1, registry_texts[(SUBJECT, 1)])


def topic(spark, values):
    rows = [(v, "claims.events", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def test_envelope_cases(spark, pinned_v1):
    header = b"\x00\x00\x00\x00\x01"
    # Well-formed and deliberately broken frames, made up for the test.
    cases = [
        (header + GOLDEN_V1, None),
        (b"\x07" + bytes(range(40)), "bad_magic_byte"),
        (b'{"claim_event_id": "ab41-07"}', "bad_magic_byte"),
        (b"\x00" + (987654).to_bytes(4, "big") + bytes(30), "schema_id_mismatch"),
        (b"", "bad_magic_byte"),
        (header, "bad_magic_byte"),
        (None, "bad_magic_byte"),
        (header + GOLDEN_V1[:-3], "avro_decode_failed"),
        (header + GOLDEN_V1[:STATUS_AT] + b"\x08" + GOLDEN_V1[STATUS_AT + 1 :], "avro_decode_failed"),
    ]
    df = frames.decode_frames(topic(spark, [c[0] for c in cases]), pinned_v1)
    got = [r.envelope_error for r in df.orderBy("kafka_offset").collect()]
    assert got == [c[1] for c in cases]


def test_split_reads_unsigned_id_and_body(spark):
    value = b"\x00\xff\xff\xff\xfe" + b"abc"
    [row] = frames.split_frames(topic(spark, [value])).collect()
    assert row.magic_ok and row.schema_id == 4294967294 and bytes(row.body) == b"abc"


def test_error_union_valid_row_is_empty(spark, pinned_v1):
    checked = frames.check_topic(
        topic(spark, [b"\x00\x00\x00\x00\x01" + GOLDEN_V1, None]), pinned_v1, claims.RULES, "2026-03-10T15:00:00Z"
    )
    got = [r.errors for r in checked.orderBy("kafka_offset").collect()]
    assert got == [[], ["bad_magic_byte"]]


def test_encode_then_decode_gives_rows_back(spark, data_root, registry_texts):
    v2 = contracts.Contract(SUBJECT, 2, 2, registry_texts[(SUBJECT, 2)])
    table = spark.read.parquet(f"{data_root}/sf0.001/claim_events.parquet")
    values, keep = wire_values(table, v2)
    encoded = table.where(keep).select(
        "kafka_partition", "kafka_offset", *claims.EVENT_FIELDS,
        frames.encode_records(table, v2, values).alias("value"),
    )
    as_topic = encoded.select(
        "value", F.lit("t").alias("topic"), F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"), *[F.col(c).alias(f"orig_{c}") for c in claims.EVENT_FIELDS],
    )
    decoded = frames.decode_frames(as_topic, v2, keep=[f"orig_{c}" for c in claims.EVENT_FIELDS])
    rows = decoded.collect()
    assert rows and all(r.envelope_error is None for r in rows)
    for r in rows:
        for c in claims.EVENT_FIELDS:
            want = r[f"orig_{c}"]
            got = r.payload[c]
            if c == "event_ts":
                want = want.replace(microsecond=want.microsecond // 1000 * 1000)
            assert got == want or (isinstance(got, float) and got != got and want != want), c


def test_spark_avro_codec_agrees_or_reports_the_missing_package(spark, data_root, registry_texts):
    from pyspark.errors import AnalysisException

    from eventgate.plans import common

    contract = common.pinned(spark, f"{data_root}/sf0.001")
    rows = common.topic(spark, f"{data_root}/sf0.001")
    try:
        native = frames.decode_frames(rows, contract, codec_name="spark-avro")
        got = sorted((r.kafka_partition, r.kafka_offset, r.envelope_error) for r in native.collect())
    except AnalysisException as exc:
        assert "AVRO_NOT_LOADED" in str(exc)
        return
    want = sorted((r.kafka_partition, r.kafka_offset, r.envelope_error) for r in frames.decode_frames(rows, contract).collect())
    assert got == want
