"""The event table: create, scan, day scans, health reports and a rule audit of its rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.functions import rules as R
from eventgate.operators import dedupe, reports
from eventgate.plans import common
from eventgate.plans.loads import table_over_events
from eventgate.sources import storage
from eventgate.sources.table import EventTable

# DuckDB SQL stating the table reports by their definitions.
REPORT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT claim_event_id) AS BIGINT) AS distinct_events
FROM claim_events
"""

REPORT_BY_STATUS_SQL = """
SELECT claim_status, CAST(count(*) AS BIGINT) AS claims,
       CAST(round(sum(CAST(claim_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_amount
FROM claim_events GROUP BY claim_status
ORDER BY claims DESC, claim_status ASC NULLS LAST
"""

REPORT_COMMITS_SQL = """
SELECT CAST(count(DISTINCT commit_id) AS BIGINT) AS snapshots FROM claim_events
"""

REPORT_COUNTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT claim_event_id) AS BIGINT) AS distinct_events
FROM claim_events GROUP BY 1
"""

REPORT_LATENCY_EXACT_SQL = """
WITH l AS (
  SELECT CAST(floor(epoch_us(ingested_at) / 1e6) AS BIGINT) - CAST(floor(epoch_us(event_ts) / 1e6) AS BIGINT) AS latency
  FROM claim_events WHERE ingested_at IS NOT NULL AND event_ts IS NOT NULL
), c AS (
  SELECT latency, count(*) OVER (ORDER BY latency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
         count(*) OVER () AS n
  FROM l
)
SELECT CAST(min(CASE WHEN at_or_below >= 0.5 * n THEN latency END) AS BIGINT) AS p50,
       CAST(min(CASE WHEN at_or_below >= 0.95 * n THEN latency END) AS BIGINT) AS p95
FROM c
"""

TABLE_SCAN_SQL = "SELECT * FROM claim_events"

TABLE_DAY_SCAN_SQL = """
SELECT * FROM claim_events
WHERE CAST(timezone('UTC', event_ts) AS DATE) BETWEEN DATE '2026-01-25' AND DATE '2026-01-27'
"""

LATENCY_BY_DAY_SQL = """
WITH l AS (
  SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
         CAST(floor(epoch_us(ingested_at) / 1e6) AS BIGINT) - CAST(floor(epoch_us(event_ts) / 1e6) AS BIGINT) AS latency
  FROM claim_events WHERE ingested_at IS NOT NULL AND event_ts IS NOT NULL
), c AS (
  SELECT event_date, latency, count(*) OVER (PARTITION BY event_date) AS n,
         count(*) OVER (PARTITION BY event_date ORDER BY latency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM l
)
SELECT event_date, min(latency) FILTER (WHERE 100 * upto >= 50 * n) AS p50, min(latency) FILTER (WHERE 100 * upto >= 95 * n) AS p95
FROM c GROUP BY event_date
"""

CLAIM_CURRENT_STATE_SQL = """
WITH e AS (SELECT * FROM claim_events WHERE claim_id IS NOT NULL AND claim_status IS NOT NULL AND event_ts IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY event_ts DESC, kafka_partition DESC, kafka_offset DESC,
                               claim_status DESC, claim_amount DESC NULLS LAST) AS place
  FROM e
), c AS (SELECT claim_id, min(event_ts) AS first_event_ts, count(DISTINCT claim_event_id) AS events FROM e GROUP BY claim_id)
SELECT r.claim_id, r.claim_status, r.claim_amount, r.event_ts, c.first_event_ts, c.events
FROM r JOIN c ON r.claim_id = c.claim_id WHERE place = 1
"""

TABLE_REPAIR_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_event_id ORDER BY ingested_at, commit_id, kafka_partition, kafka_offset) AS place
  FROM claim_events
) WHERE place = 1 OR claim_event_id IS NULL
"""

DAY_SCAN_FIRST = dt.date(2026, 1, 25)
DAY_SCAN_LAST = dt.date(2026, 1, 27)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the event table at a new location (if absent) and read it back: no rows, fixed columns."""
    return EventTable(spark, storage.fresh_folder(spark, "table-create")).create_if_absent().read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the event table with its declared schema."""
    return common.event_table(spark, data_dir)


def table_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the event days 2026-01-25 to 2026-01-27, reading only those day partitions."""
    return table_over_events(spark, data_dir, "day-scan").read_days(DAY_SCAN_FIRST, DAY_SCAN_LAST)


def report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct event ids of the event table."""
    return reports.counts(common.event_table(spark, data_dir))


def report_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and amount total per claim status, largest count first."""
    return reports.by_status(common.event_table(spark, data_dir))


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p95 of event-to-table latency in whole seconds."""
    return reports.latency_approx(common.event_table(spark, data_dir))


def report_latency_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and p95 of event-to-table latency in whole seconds."""
    return reports.latency_exact(common.event_table(spark, data_dir))


def report_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that wrote rows now in the event table."""
    return reports.commits(common.event_table(spark, data_dir))


def report_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct event ids per UTC event day."""
    return reports.counts_by_day(common.event_table(spark, data_dir))


def table_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, duplicates, latency percentiles and commits of the event table in one scan.

    The report is written to a fresh report folder together with its per-status
    breakdown (``summary`` and ``by_status``); the summary row is returned.
    """
    location = storage.fresh_folder(spark, "health-report")
    reports.write_health_report(common.event_table(spark, data_dir), location)
    return spark.read.parquet(f"{location}/summary")


def table_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows that break any of the nine business rules, with the codes in rule order."""
    table = common.event_table(spark, data_dir)
    errors = R.rule_errors(claims.RULES, F.col, common.RUN_AS_OF)
    return (
        table.select("kafka_partition", "kafka_offset", "commit_id", errors.alias("rule_errors"))
        .where(F.size("rule_errors") > 0)
    )


def latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and p95 of event-to-table latency per UTC event day."""
    return reports.latency_by_day(common.event_table(spark, data_dir))


def claim_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim's latest status and amount, since when, and from how many events."""
    events = common.event_table(spark, data_dir).dropna(subset=["claim_id", "claim_status", "event_ts"])
    order = ["kafka_partition", "kafka_offset"]
    return dedupe.latest_states(events, "claim_id", "event_ts", order, ["claim_status", "claim_amount"], claims.KEY)


def repair(table: EventTable) -> None:
    """Rewrite the table with one row per event id, the one written first; readers see the old rows or all of the new ones."""
    table.rewrite(dedupe.drop_repeats(table.stored(), claims.KEY, ["ingested_at", "commit_id", "kafka_partition", "kafka_offset"]))


def table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the copies of events that redeliveries left in the event table; returns the table afterwards."""
    table = table_over_events(spark, data_dir, "table-repair")
    repair(table)
    return table.read()
