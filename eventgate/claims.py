"""The claim-event preset: topic names, table layout and the nine ordered rules.

Claim events are health-insurance claim lifecycle events published to a topic
keyed by member. The contract subject names their Avro schema versions; the
event table holds the nine event fields plus lineage, load time and commit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventgate.functions import rules as R

SUBJECT = "claims.events-value"
TOPIC = "claims.events"
DEAD_LETTER_TOPIC = "claims.events.dlq"
TOPIC_PARTITIONS = 6
KEY = "claim_event_id"

# The claim statuses of the contract's enum, in wire order.
STATUSES = ("SUBMITTED", "APPROVED", "DENIED", "PENDING_REVIEW")
# One capital letter, two digits, then optionally a dot and 1-4 capitals or digits.
DIAGNOSIS_PATTERN = r"^[A-Z][0-9]{2}(\.[0-9A-Z]{1,4})?\z"
MAX_AMOUNT = 1_000_000.0
FUTURE_TOLERANCE_SECONDS = 300
DEFAULT_HORIZON_DAYS = 3
MAX_ROWS_PER_BATCH = 50_000

EVENT_SCHEMA = StructType(
    [
        StructField("claim_event_id", StringType()),
        StructField("claim_id", StringType()),
        StructField("member_id", StringType()),
        StructField("provider_id", StringType()),
        StructField("claim_status", StringType()),
        StructField("claim_amount", DoubleType()),
        StructField("diagnosis_code", StringType()),
        StructField("service_date", DateType()),
        StructField("event_ts", TimestampType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

TABLE_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ingested_at", TimestampType()),
        StructField("commit_id", LongType()),
    ]
)
TABLE_COLUMNS = [f.name for f in TABLE_SCHEMA.fields]
ROW_COLUMNS = TABLE_COLUMNS[:-1]

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RULES = [
    R.not_blank("claim_event_id"),
    R.not_blank("claim_id"),
    R.not_blank("member_id"),
    R.not_blank("provider_id"),
    R.one_of("claim_status", STATUSES, "invalid_claim_status"),
    R.in_range("claim_amount", 0.0, MAX_AMOUNT, "invalid_claim_amount"),
    R.matches("diagnosis_code", DIAGNOSIS_PATTERN, "invalid_diagnosis_code"),
    R.date_not_after_run("service_date", "service_date_in_future"),
    R.time_not_after_run("event_ts", FUTURE_TOLERANCE_SECONDS, "event_ts_in_future"),
]
RULE_CODES = [r.code for r in RULES]


def rule(code: str) -> R.Rule:
    """The claim rule with error code ``code``."""
    return next(r for r in RULES if r.code == code)
