"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from eventgate import claims
from eventgate.operators import dedupe
from eventgate.plans import common, loads
from eventgate.sources import storage
from eventgate.sources.topic import stage_topic_files


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frames_are_decoded_once_even_under_a_payload_filter(spark, data_root):
    df = loads.valid_claims_by_status(spark, f"{data_root}/sf0.001")
    text = plan(df)
    assert text.count("MapInArrow") == 1 and "ArrowEvalPython" not in text


def test_horizon_prunes_the_table_lookup(spark, data_root):
    table = loads.table_over_events(spark, f"{data_root}/sf0.001", "plan")
    rows = loads.table_rows(common.checked(spark, f"{data_root}/sf0.001"), common.RUN_AS_OF)
    table.append_commit(rows.limit(5), table.next_commit_id())
    text = plan(dedupe.insert_if_absent(rows, table.keys(since=dt.date(2026, 2, 28)), claims.KEY))
    assert "LeftAnti" in text
    assert "PartitionFilters: [isnotnull(event_date" in text and "GreaterThanOrEqual(event_ts," in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(loads.partition_lag(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<partition:int,offset:bigint>" in text
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint>" in text


def test_staged_files_are_nearly_full(spark):
    topic = spark.range(60_000).select((F.col("id") % 6).cast("int").alias("partition"), F.col("id").alias("offset"))
    source = stage_topic_files(topic, f"{storage.fresh_folder(spark, 'staged')}/topic", 1_000)
    sizes = [r["count"] for r in spark.read.parquet(source.location).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) <= 1_000 and len(sizes) < 80


def test_staged_files_are_nearly_full(spark):
    topic = spark.range(11_000).select(
        F.lit(b"").alias("key"), F.lit(b"").alias("value"), F.lit("made-up").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset")
    )
    source = stage_topic_files(topic, f"{storage.fresh_folder(spark, 'full')}/topic", 1_000)
    sizes = [r["count"] for r in spark.read.parquet(source.location).groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == 11_000 and max(sizes) <= 1_000 and len(sizes) <= 13
