"""Dead-letter jobs: build, write, peek, replay, re-ingest and summarise dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from eventgate import claims
from eventgate.operators import contracts, deadletter, frames, route
from eventgate.plans import common, loads
from eventgate.sources import storage
from eventgate.sources.deadletters import DeadLetterSink

# First dead letters of the topic and replayed source rows, by definition (DuckDB).
DLQ_PEEK_SQL = """
WITH p AS (
  SELECT "partition" AS dlq_partition, "offset" AS dlq_offset, decode(value) AS j
  FROM dead_letter_records
)
SELECT dlq_partition, dlq_offset,
       CAST(json_extract(j, '$.errors') AS VARCHAR[]) AS errors,
       CAST(json_extract(j, '$.kafka_partition') AS INTEGER) AS kafka_partition,
       CAST(json_extract(j, '$.kafka_offset') AS BIGINT) AS kafka_offset,
       json_extract_string(j, '$.source_topic') AS source_topic,
       CAST(json_extract_string(j, '$.failed_at') AS TIMESTAMPTZ) AS failed_at
FROM p ORDER BY dlq_partition, dlq_offset LIMIT 5
"""

DLQ_REPLAY_SQL = """
WITH p AS (SELECT decode(value) AS j FROM dead_letter_records WHERE json_valid(decode(value))
           AND json_type(decode(value)) = 'OBJECT')
SELECT from_base64(replace(replace(json_extract_string(j, '$.raw_value_b64'), chr(13), ''), chr(10), '')) AS value,
       json_extract_string(j, '$.source_topic') AS topic,
       CAST(json_extract(j, '$.kafka_partition') AS INTEGER) AS "partition",
       CAST(json_extract(j, '$.kafka_offset') AS BIGINT) AS "offset"
FROM p
"""

DEAD_LETTER_CODE_COUNTS_SQL = """
WITH p AS (
  SELECT decode(value) AS j, "offset" AS o FROM dead_letter_records
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
    AND json_type(json_extract(decode(value), '$.errors')) = 'ARRAY'
), r AS (
  SELECT CAST(json_extract(j, '$.errors') AS VARCHAR[]) AS errors,
         CAST(json_extract(j, '$.kafka_partition') AS INTEGER) AS kp,
         CAST(json_extract(j, '$.kafka_offset') AS BIGINT) AS ko,
         CAST(json_extract_string(j, '$.failed_at') AS TIMESTAMPTZ) AS fa, o
  FROM p
), rec AS (
  SELECT code, count(*) AS records FROM (SELECT unnest(list_distinct(errors)) AS code FROM r) GROUP BY code
), latest AS (
  SELECT errors FROM (
    SELECT errors, row_number() OVER (PARTITION BY kp, ko ORDER BY fa DESC NULLS LAST, o DESC) AS rn FROM r
  ) WHERE rn = 1
), fr AS (
  SELECT code, count(*) AS frames FROM (SELECT unnest(list_distinct(errors)) AS code FROM latest) GROUP BY code
)
SELECT rec.code, CAST(rec.records AS BIGINT) AS records, CAST(coalesce(fr.frames, 0) AS BIGINT) AS frames
FROM rec LEFT JOIN fr ON rec.code = fr.code
"""


DEAD_LETTER_AGE_SQL = """
WITH p AS (
  SELECT decode(value) AS j, "offset" AS o FROM dead_letter_records
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' AND json_type(json_extract(decode(value), '$.errors')) = 'ARRAY'
), r AS (
  SELECT CAST(json_extract(j, '$.errors') AS VARCHAR[]) AS errors, CAST(json_extract(j, '$.kafka_partition') AS INTEGER) AS kp,
         CAST(json_extract(j, '$.kafka_offset') AS BIGINT) AS ko, CAST(json_extract_string(j, '$.failed_at') AS TIMESTAMPTZ) AS fa, o
  FROM p
), f AS (
  SELECT kp, ko, min(fa) AS failed, arg_max(errors, (fa, o)) AS errors FROM r
  WHERE kp IS NOT NULL AND ko IS NOT NULL AND fa IS NOT NULL GROUP BY kp, ko
), l AS (
  SELECT kafka_partition AS kp, kafka_offset AS ko, max(ingested_at) AS loaded
  FROM (SELECT * FROM claim_events UNION ALL SELECT * FROM replayed_events) GROUP BY ALL
), w AS (
  SELECT unnest(list_distinct(errors)) AS code,
         epoch(TIMESTAMPTZ '2026-03-03 00:00:00+00')::BIGINT - CAST(floor(epoch_us(failed) / 1e6) AS BIGINT) AS age
  FROM f LEFT JOIN l ON f.kp = l.kp AND f.ko = l.ko WHERE loaded IS NULL OR loaded < failed
)
SELECT code, count(*) AS frames, max(age) AS oldest_age, quantile_disc(age, 0.5) AS median_age FROM w GROUP BY code
"""


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.checked(spark, data_dir)


def dlq_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayable dead-letter record of each rejected topic row.

    The records are serialised and read back, so what is returned is what a sink holds.
    """
    records = deadletter.to_records(route.route_invalid(_checked(spark, data_dir)), common.RUN_AS_OF)
    return records.select(deadletter.record_of(deadletter.record_json(records)).alias("r")).select("r.*")


def dlq_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a load's dead letters twice under one load id (a retry) and read the sink back."""
    sink = DeadLetterSink(spark, storage.fresh_folder(spark, "dlq-write")).create_if_absent()
    records = dlq_record(spark, data_dir)
    sink.write(records, load_id=1)
    sink.write(records, load_id=1)
    return sink.read().select(*deadletter.RECORD_FIELDS, "value")


def dlq_peek(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` dead letters of the dead-letter topic, decoded."""
    return deadletter.peek(common.read(spark, data_dir, "dead_letter_records"), n)


def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters turned back into source rows with their original bytes and position."""
    return deadletter.replay(common.read(spark, data_dir, "dead_letter_records"))


def dlq_replay_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead-letter topic through a multi-version load; returns the rows it inserts."""
    replayed = dlq_replay(spark, data_dir)
    table, _, commit_id = loads.load_over_events(
        spark, data_dir, "dlq-replay-ingest", None, multi_version=True, topic_rows=replayed
    )
    return loads.commit_rows(table, commit_id)


def dlq_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered, rows dead-lettered and their share for one load."""
    return deadletter.share(_checked(spark, data_dir))


def dlq_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load's rejected rows per error code."""
    return deadletter.code_counts(route.route_invalid(_checked(spark, data_dir)))


def dead_letter_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct rejected frames per code in the existing dead-letter topic."""
    return deadletter.topic_code_counts(common.read(spark, data_dir, "dead_letter_records"))


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error code of each frame's latest dead letter: frames, and those a replay would now load.

    A frame is recoverable when its original bytes, decoded under their own
    registered version and resolved to the latest, pass every check at the
    run time. Shows which rejection causes a contract upgrade has fixed.
    """
    reg = common.registry(spark, data_dir)
    latest_contract = contracts.pin_latest(reg, claims.SUBJECT)
    writers = contracts.versions(reg, claims.SUBJECT)
    rec = F.col("record")
    records = deadletter.parse_records(common.read(spark, data_dir, "dead_letter_records")).where(
        rec.getField("errors").isNotNull()
    )
    latest = records.groupBy(
        rec.getField("kafka_partition").alias("partition"), rec.getField("kafka_offset").alias("offset")
    ).agg(F.max_by(rec, F.struct(rec.getField("failed_at"), F.col("offset"))).alias("record"))
    frames_df = latest.select(
        "partition",
        "offset",
        rec.getField("errors").alias("codes"),
        rec.getField("source_topic").alias("topic"),
        F.try_to_binary(F.regexp_replace(rec.getField("raw_value_b64"), "[\\r\\n]", ""), F.lit("base64")).alias("value"),
    )
    checked = frames.check_topic(
        frames_df, latest_contract, claims.RULES, common.RUN_AS_OF, writers, keep=("topic", "codes")
    )
    return (
        checked.select(F.explode(F.array_distinct("codes")).alias("code"), (F.size("errors") == 0).alias("ok"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("frames"), F.count_if("ok").alias("recoverable"))
    )


def dead_letter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error code, how many dead-lettered frames still wait to be loaded, and their oldest and median age."""
    loaded = common.event_table(spark, data_dir).union(common.read(spark, data_dir, "replayed_events").select(*claims.TABLE_COLUMNS))
    return deadletter.waiting_ages(common.read(spark, data_dir, "dead_letter_records"), loaded, common.RUN_AS_OF)
