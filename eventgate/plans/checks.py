"""Queries over the checked topic: frames, envelope codes, rules and routing.

Every query reads ``claim_frames`` and the contract registry, decodes each row
under the latest claim contract and reports one stage of the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.functions import avro, rules as R
from eventgate.operators import contracts, frames, route
from eventgate.plans import common

# Frame header check, split and census by definition over the raw bytes (DuckDB).
FRAME_CHECK_SQL = """
SELECT value AS raw_value, "partition" AS kafka_partition, "offset" AS kafka_offset,
       coalesce(octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00', false) AS magic_ok
FROM claim_frames
"""

FRAME_SPLIT_SQL = """
WITH f AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, hex(value) AS h,
         coalesce(octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00', false) AS magic_ok
  FROM claim_frames
)
SELECT kafka_partition, kafka_offset, magic_ok,
       CASE WHEN magic_ok THEN ('0x' || substr(h, 3, 8))::BIGINT END AS schema_id,
       CASE WHEN magic_ok THEN unhex(substr(h, 11)) END AS body
FROM f
"""

FRAME_SCHEMA_CENSUS_SQL = """
WITH f AS (
  SELECT CASE WHEN coalesce(octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00', false)
              THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id
  FROM claim_frames
), g AS (SELECT schema_id, count(*) AS frames FROM f GROUP BY schema_id),
r AS (SELECT DISTINCT subject, version, schema_id FROM schema_versions)
SELECT g.schema_id, r.subject, r.version, CAST(g.frames AS BIGINT) AS frames
FROM g LEFT JOIN r ON g.schema_id = r.schema_id
"""


def frame_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic row's bytes and position, and whether its frame header is well formed."""
    return frames.check_frames(common.topic(spark, data_dir))


def frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema id and Avro body of every framed topic row."""
    return frames.split_frames(common.topic(spark, data_dir))


def frame_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows per frame schema id, with the registered subject and version behind each id."""
    split = frames.split_frames(common.topic(spark, data_dir))
    per_id = split.groupBy("schema_id").agg(F.count(F.lit(1)).alias("frames"))
    registered = common.registry(spark, data_dir).select("subject", "version", "schema_id").distinct()
    return per_id.join(registered, "schema_id", "left").select("schema_id", "subject", "version", "frames")


def envelope_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one envelope code per topic row: bad header, wrong schema id or undecodable body."""
    decoded = frames.decode_frames(common.topic(spark, data_dir), common.pinned(spark, data_dir))
    return decoded.select("kafka_partition", "kafka_offset", "envelope_error")


def error_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope code and ordered rule codes of every topic row in one list; empty means valid."""
    return common.checked(spark, data_dir).select("kafka_partition", "kafka_offset", "errors")


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the nine business rules each decoded claim fails, in rule order."""
    return common.checked(spark, data_dir).select("kafka_partition", "kafka_offset", "rule_errors")


def _rule_failures(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    rule = claims.rule(code)
    decoded = frames.decode_frames(common.topic(spark, data_dir), common.pinned(spark, data_dir))
    return decoded.where(
        F.col("payload").isNotNull() & R.failing(rule, frames.payload_field, common.RUN_AS_OF)
    ).select("kafka_partition", "kafka_offset", frames.payload_field(rule.field).alias("value"))


def missing_claim_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose event id is null or blank (only U+0020 spaces are trimmed)."""
    return _rule_failures(spark, data_dir, "missing_claim_event_id")


def missing_claim_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose claim id is null or blank."""
    return _rule_failures(spark, data_dir, "missing_claim_id")


def missing_member_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose member id is null or blank."""
    return _rule_failures(spark, data_dir, "missing_member_id")


def missing_provider_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose provider id is null or blank."""
    return _rule_failures(spark, data_dir, "missing_provider_id")


def invalid_claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose status is not exactly one of the four known statuses."""
    return _rule_failures(spark, data_dir, "invalid_claim_status")


def invalid_claim_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose amount is not in (0, 1,000,000]; NaN and infinities fail."""
    return _rule_failures(spark, data_dir, "invalid_claim_amount")


def invalid_diagnosis_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose diagnosis code is not a capital, two digits and an optional dotted suffix."""
    return _rule_failures(spark, data_dir, "invalid_diagnosis_code")


def service_date_in_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose service date is missing or after the run date."""
    return _rule_failures(spark, data_dir, "service_date_in_future")


def event_ts_in_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded claims whose event time is missing or over five minutes past the run time."""
    return _rule_failures(spark, data_dir, "event_ts_in_future")


def route_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows that pass every check, with their decoded fields."""
    fields = [name for name, _ in _payload_fields(spark, data_dir)]
    return route.valid_payloads(common.checked(spark, data_dir), fields)


def _payload_fields(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    return avro.record_columns(common.pinned(spark, data_dir).schema_json)


def route_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows that fail any check, with their original bytes and reasons."""
    return route.route_invalid(common.checked(spark, data_dir)).select(
        "kafka_partition", "kafka_offset", "raw_value", "errors"
    )


def project_table_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows shaped as event-table rows, stamped with the load's run time."""
    return route.project_table_rows(common.checked(spark, data_dir), claims.EVENT_FIELDS, common.RUN_AS_OF)


def multi_version_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames decoded under their own registered version and resolved to the latest one."""
    reg = common.registry(spark, data_dir)
    latest = contracts.pin_latest(reg, claims.SUBJECT)
    writers = contracts.versions(reg, claims.SUBJECT)
    decoded = frames.decode_frames(common.topic(spark, data_dir), latest, writers)
    version_of = reg.where(F.col("subject") == claims.SUBJECT).groupBy("schema_id").agg(F.max("version").alias("version"))
    fields = [name for name, _ in _payload_fields(spark, data_dir)]
    return (
        decoded.where(F.col("payload").isNotNull())
        .join(version_of, "schema_id")
        .select(
            "kafka_partition",
            "kafka_offset",
            "schema_id",
            "version",
            *[frames.payload_field(f).alias(f) for f in fields],
        )
    )
