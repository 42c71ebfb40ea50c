"""Table health reports: counts, duplicates, per-status totals, latency and commits.

All are aggregations Spark plans with partial (map-side) aggregation. Exact
percentiles rank the distinct latencies (weighted by their counts) with
distributed running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate import claims
from eventgate.functions import clock
from eventgate.operators import ranking

QUANTILES = (0.5, 0.95)


def latency_seconds(table: DataFrame) -> Column:
    """Whole epoch seconds of ``ingested_at`` minus those of ``event_ts`` (each floored first)."""
    return F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(F.col("event_ts"))


def _with_latency(table: DataFrame) -> DataFrame:
    both = F.col("ingested_at").isNotNull() & F.col("event_ts").isNotNull()
    return table.where(both).select(latency_seconds(table).alias("latency"))


def counts(table: DataFrame, key: str = claims.KEY) -> DataFrame:
    """Rows and distinct non-null keys; equal when no key was inserted twice."""
    return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_events"))


def by_status(table: DataFrame) -> DataFrame:
    """Events and their amount total (2 decimals, halves away from zero) per status, largest first."""
    return (
        table.groupBy("claim_status")
        .agg(F.count(F.lit(1)).alias("claims"), F.round(F.sum("claim_amount"), 2).alias("total_amount"))
        .orderBy(F.desc("claims"), F.asc_nulls_last("claim_status"))
    )


def latency_approx(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 of the latency in whole seconds (rank error below n / accuracy)."""
    q = F.percentile_approx("latency", list(QUANTILES), accuracy)
    return _with_latency(table).agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


def latency_exact(table: DataFrame) -> DataFrame:
    """Exact p50 and p95: the smallest latency that at least so many in 100 do not exceed."""
    found = ranking.percentiles(_with_latency(table), [], "latency", {"p50": 50, "p95": 95})
    return found.select(F.col("p50").cast("bigint"), F.col("p95").cast("bigint"))


def latency_by_day(table: DataFrame) -> DataFrame:
    """Exact p50 and p95 of the latency per UTC event day."""
    both = F.col("ingested_at").isNotNull() & F.col("event_ts").isNotNull()
    rows = table.where(both).select(clock.utc_date(F.col("event_ts")).alias("event_date"), latency_seconds(table).alias("latency"))
    return ranking.percentiles(rows, ["event_date"], "latency", {"p50": 50, "p95": 95})


def commits(table: DataFrame) -> DataFrame:
    """Commits that wrote rows still in the table."""
    return table.agg(F.count_distinct("commit_id").alias("snapshots"))


def counts_by_day(table: DataFrame, key: str = claims.KEY) -> DataFrame:
    """Rows and distinct keys per UTC event day; a null event time forms one group."""
    return table.groupBy(clock.utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_events")
    )


def health(table: DataFrame, key: str = claims.KEY, accuracy: int = 10_000) -> DataFrame:
    """Counts, duplicates, approximate latency percentiles and commits in one scan."""
    both = F.col("ingested_at").isNotNull() & F.col("event_ts").isNotNull()
    lat = F.when(both, latency_seconds(table))
    q = F.percentile_approx(lat, list(QUANTILES), accuracy)
    return table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_events"),
        q.alias("q"),
        F.count_distinct("commit_id").alias("snapshots"),
    ).select(
        "rows",
        "distinct_events",
        (F.col("rows") - F.col("distinct_events")).alias("duplicates"),
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        "snapshots",
    )


def write_health_report(table: DataFrame, location: str) -> None:
    """Write the health summary and the per-status breakdown side by side under ``location``."""
    health(table).coalesce(1).write.mode("errorifexists").parquet(f"{location}/summary")
    by_status(table).coalesce(1).write.mode("errorifexists").parquet(f"{location}/by_status")
