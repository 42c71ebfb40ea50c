"""The ingest load and the queries about what a load brings.

``load_frames`` is one load (a bounded read of the topic, or one micro-batch):
decode and check every row once, keep one row per event id, insert the ids the
table does not hold yet as one commit, and dead-letter the rest. The checked
rows are persisted so the two sinks share one decoding pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.functions import clock
from eventgate.operators import contracts, deadletter, dedupe, frames, reports, route
from eventgate.plans import common
from eventgate.sources import storage
from eventgate.sources.deadletters import DeadLetterSink
from eventgate.sources.table import CatalogEventTable, EventTable

ORDER = ["kafka_partition", "kafka_offset"]


@dataclass(frozen=True)
class LoadSettings:
    """What one load needs besides its input rows."""

    contract: contracts.Contract
    as_of: dt.datetime | str
    horizon_days: int | None = claims.DEFAULT_HORIZON_DAYS
    writers: tuple[contracts.Contract, ...] | None = None
    rebalance: bool = True
    key_index: bool = False


def table_rows(checked: DataFrame, as_of, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid rows as table rows, one per event id (lowest partition, then offset).

    With ``columns``, only those besides the id and the position, so that no others are exchanged.
    """
    rows = route.project_table_rows(checked, claims.EVENT_FIELDS, as_of)
    if columns is not None:
        rows = rows.select(claims.KEY, *ORDER, *columns)
    return dedupe.first_per_key(rows, claims.KEY, ORDER)


def new_rows(deduped: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Deduplicated rows whose event id is not among ``existing_keys``."""
    return dedupe.insert_if_absent(deduped, existing_keys, claims.KEY)


def load_frames(
    topic_rows: DataFrame,
    settings: LoadSettings,
    table: EventTable | CatalogEventTable,
    sink: DeadLetterSink,
    commit_id: int,
    on_phase: Callable[[str], None] | None = None,
) -> None:
    """Run one load as commit ``commit_id``: table rows first, then dead letters.

    Re-running a load with the same commit id (a retry after a crash anywhere)
    replaces its own table files and dead letters, so nothing is doubled.
    ``on_phase`` is called after each sink write (``"table"``, ``"dead_letters"``).
    """
    checked = frames.check_topic(
        topic_rows, settings.contract, claims.RULES, settings.as_of, settings.writers
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        since = None
        if settings.horizon_days is not None:
            since = clock.horizon_start(settings.as_of, settings.horizon_days)
        table.insert_absent(table_rows(checked, settings.as_of), commit_id, since, settings.rebalance, settings.key_index)
        if on_phase:
            on_phase("table")
        sink.write(deadletter.to_records(route.route_invalid(checked), settings.as_of), commit_id)
        if on_phase:
            on_phase("dead_letters")
    finally:
        checked.unpersist()


# --------------------------------------------------------------------------- set-up


def table_over_events(spark: SparkSession, data_dir: str, name: str) -> EventTable:
    """A new table on top of ``claim_events``, which is read but neither changed nor copied."""
    base = f"{data_dir.rstrip('/')}/claim_events.parquet"
    return EventTable(spark, storage.fresh_folder(spark, name)).create_if_absent(base)


def run_settings(spark: SparkSession, data_dir: str, horizon_days: int | None, multi_version: bool = False) -> LoadSettings:
    """Settings of a load at the jobs' run time, pinned to the latest contract."""
    reg = common.registry(spark, data_dir)
    contract = contracts.pin_latest(reg, claims.SUBJECT)
    writers = tuple(contracts.versions(reg, claims.SUBJECT)) if multi_version else None
    return LoadSettings(contract, common.RUN_AS_OF, horizon_days, writers)


def load_over_events(spark, data_dir, name, horizon_days, multi_version=False, topic_rows=None):
    """Load the topic (or ``topic_rows``) onto the event table as one commit that stores only the rows it adds."""
    table = table_over_events(spark, data_dir, name)
    sink = DeadLetterSink(spark, storage.fresh_folder(spark, f"{name}-dlq")).create_if_absent()
    commit_id = table.next_commit_id()
    rows = topic_rows if topic_rows is not None else common.topic(spark, data_dir)
    load_frames(rows, run_settings(spark, data_dir, horizon_days, multi_version), table, sink, commit_id)
    return table, sink, commit_id


def commit_rows(table: EventTable, commit_id: int) -> DataFrame:
    """The twelve row columns of the rows one commit wrote."""
    return table.read_load(commit_id).select(*claims.ROW_COLUMNS)


# --------------------------------------------------------------------------- queries


def batch_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load's valid table rows, one per event id: the lowest partition, then offset."""
    return table_rows(common.checked(spark, data_dir), common.RUN_AS_OF)


def valid_claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid claim events a load brings, and for how much, per status."""
    rows = table_rows(common.checked(spark, data_dir), common.RUN_AS_OF, ["claim_status", "claim_amount"])
    return reports.by_status(rows)


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated valid events, and those older than the three-day lookup horizon."""
    start = clock.horizon_start(common.RUN_AS_OF, claims.DEFAULT_HORIZON_DAYS)
    cutoff = F.lit(dt.datetime.combine(start, dt.time(), clock.UTC)).cast("timestamp")
    return table_rows(common.checked(spark, data_dir), common.RUN_AS_OF, ["event_ts"]).agg(
        F.count(F.lit(1)).alias("deduped"), F.count_if(F.col("event_ts") < cutoff).alias("older_than_horizon")
    )


def _horizon_keys(spark, data_dir, horizon_days):
    table = common.event_table(spark, data_dir)
    if horizon_days is not None:
        start = clock.horizon_start(common.RUN_AS_OF, horizon_days)
        cutoff = F.lit(dt.datetime.combine(start, dt.time(), clock.UTC)).cast("timestamp")
        table = table.where(F.col("event_ts") >= cutoff)
    return table.select(claims.KEY)


def rows_to_insert(
    spark: SparkSession, data_dir: str, horizon_days: int | None, multi_version: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """The deduplicated valid rows of a load whose id the event table lacks (read-only), with ``columns`` as in ``table_rows``."""
    checked = common.checked(spark, data_dir, multi_version=multi_version)
    return new_rows(table_rows(checked, common.RUN_AS_OF, columns), _horizon_keys(spark, data_dir, horizon_days))


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent over the whole table: the rows a load appends as one new commit."""
    table, _, commit_id = load_over_events(spark, data_dir, "merge-insert-only", None)
    return commit_rows(table, commit_id)


def merge_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent looking up only table rows of the last three event days."""
    table, _, commit_id = load_over_events(spark, data_dir, "merge-horizon", claims.DEFAULT_HORIZON_DAYS)
    return commit_rows(table, commit_id)


def multi_version_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load that decodes each frame under its own registered version instead of dead-lettering it."""
    table, _, commit_id = load_over_events(
        spark, data_dir, "multi-version-ingest", claims.DEFAULT_HORIZON_DAYS, multi_version=True
    )
    return commit_rows(table, commit_id)


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest over a bounded read of the topic; returns the event table after the load."""
    table, _, _ = load_over_events(spark, data_dir, "batch-ingest", claims.DEFAULT_HORIZON_DAYS)
    return table.read()


def horizon_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, events the three-day horizon lets in again although the table holds them."""
    inserted = rows_to_insert(spark, data_dir, claims.DEFAULT_HORIZON_DAYS, columns=["event_ts"])
    held = common.event_table(spark, data_dir).select(claims.KEY).where(F.col(claims.KEY).isNotNull())
    return (
        inserted.join(held, claims.KEY, "left_semi")
        .groupBy(clock.utc_date(F.col("event_ts")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("reinserted"))
    )


def ingest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: delivered, dead-lettered, valid, deduplicated and inserted rows."""
    checked = common.checked(spark, data_dir).checkpoint(eager=True)
    per_partition = checked.groupBy(F.col("kafka_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.size("errors") > 0).alias("dead_lettered"),
        F.count_if(F.size("errors") == 0).alias("valid"),
    )
    deduped = table_rows(checked, common.RUN_AS_OF, [])
    present = _horizon_keys(spark, data_dir, claims.DEFAULT_HORIZON_DAYS).where(
        F.col(claims.KEY).isNotNull()
    ).distinct().withColumn("held", F.lit(True))
    flagged = deduped.join(present, claims.KEY, "left")
    kept = flagged.groupBy(F.col("kafka_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("deduped"), F.count_if(F.col("held").isNull()).alias("inserted")
    )
    return per_partition.join(kept, "partition", "left").select(
        "partition",
        "delivered",
        "dead_lettered",
        "valid",
        F.coalesce("deduped", F.lit(0)).cast("bigint").alias("deduped"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
    )


def replay_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic twice without a horizon: the second load must add nothing.

    Also counts what a three-day horizon would insert again after the first load.
    """
    table, sink, first = load_over_events(spark, data_dir, "replay-safety", None)
    settings = run_settings(spark, data_dir, None)
    second = first + 1
    load_frames(common.topic(spark, data_dir), settings, table, sink, second)
    horizon = clock.horizon_start(common.RUN_AS_OF, claims.DEFAULT_HORIZON_DAYS)
    again = new_rows(
        table_rows(common.checked(spark, data_dir), common.RUN_AS_OF),
        table.keys(since=horizon, exclude_load=second),
    ).count()
    stored = table.read()
    return stored.agg(
        F.count_if(F.col("commit_id") == first).alias("first_inserted"),
        F.count_if(F.col("commit_id") == second).alias("second_inserted"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(claims.KEY).alias("distinct_events"),
        F.lit(again).cast("bigint").alias("horizon_reinserted"),
    )


# Per topic partition: how far the event table's lineage lags the topic (DuckDB).
PARTITION_LAG_SQL = """
WITH t AS (SELECT kafka_partition AS p, max(kafka_offset) AS m FROM claim_events GROUP BY kafka_partition)
SELECT f."partition" AS "partition", CAST(count(*) AS BIGINT) AS topic_rows,
       max(f."offset") AS topic_max_offset, t.m AS table_max_offset,
       CAST(count(*) FILTER (WHERE t.m IS NULL OR f."offset" > t.m) AS BIGINT) AS rows_behind
FROM claim_frames f LEFT JOIN t ON f."partition" = t.p
GROUP BY f."partition", t.m
"""


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: topic rows and highest offset, the highest offset the table holds, rows beyond it.

    The table side is reduced to one row per partition before it meets the
    topic, so the topic is scanned once with no shuffle of its rows.
    """
    held = (
        common.event_table(spark, data_dir)
        .groupBy(F.col("kafka_partition").alias("partition"))
        .agg(F.max("kafka_offset").alias("table_max_offset"))
    )
    topic = common.topic(spark, data_dir).select("partition", "offset")
    behind = F.col("table_max_offset").isNull() | (F.col("offset") > F.col("table_max_offset"))
    return (
        topic.join(F.broadcast(held), "partition", "left")
        .groupBy("partition", "table_max_offset")
        .agg(
            F.count(F.lit(1)).alias("topic_rows"),
            F.max("offset").alias("topic_max_offset"),
            F.count_if(behind).alias("rows_behind"),
        )
        .select("partition", "topic_rows", "topic_max_offset", "table_max_offset", "rows_behind")
    )
