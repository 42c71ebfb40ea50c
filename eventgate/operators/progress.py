"""Throughput summaries of a streaming job's progress logs.

A progress log holds one JSON object per micro-batch. Blank lines and lines
that are not one JSON object (a crash can cut a line short) are skipped;
``NaN`` and infinities are accepted as numbers. Each field is read by itself, so
one odd value never drops its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions.json_text import object_fields
from eventgate.operators import ranking

# Python's JSON writer puts these bare words where a number has no decimal text.
NOT_FINITE = r"([:,\[]\s*)-?(?:NaN|Infinity)(?=\s*[,}\]])"


def parse_lines(lines: DataFrame, group: str = "log_name") -> DataFrame:
    """One row per batch line: the group column, input rows, processing rate and phase durations.

    A rate that is not finite, or text instead of a number, is no rate.
    ``duration_ms`` is a map of variants; null where the line has no object there.
    """
    fields = "num_input_rows variant, processed_rows_per_sec variant, duration_ms map<string, variant>"
    parsed = object_fields(F.regexp_replace("line", NOT_FINITE, "$1null"), fields)
    rows = F.try_variant_get("p.num_input_rows", "$", "string")
    rate = F.col("p.processed_rows_per_sec")
    return (
        lines.select(group, parsed.alias("p"))
        .where(F.col("p").isNotNull())
        .select(
            group,
            F.coalesce(rows.try_cast("bigint"), rows.try_cast("double").try_cast("bigint"), F.lit(0)).alias("num_input_rows"),
            F.when(F.schema_of_variant(rate) != "STRING", F.try_variant_get(rate, "$", "double")).alias("rate"),
            "p.duration_ms",
        )
    )


def batch_counts(batches: DataFrame, group: str = "log_name") -> DataFrame:
    """Batches, busy batches (input rows > 0) and their total input rows per group."""
    busy = F.col("num_input_rows") > 0
    return batches.groupBy(group).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(busy).alias("busy_batches"),
        F.sum(F.when(busy, F.col("num_input_rows"))).alias("total_rows"),
    )


def rate_stats(batches: DataFrame, group: str = "log_name") -> DataFrame:
    """Median, max and exclusive p90 of the finite, non-zero rates of busy batches per group.

    With rates sorted ascending x1..xm, p90 (m >= 2) uses j = floor(9(m+1)/10)
    clamped to 1..m-1 and d = 9(m+1) - 10j: (xj(10-d) + x(j+1)d) / 10, which can
    exceed xm. Each result is rounded to one decimal, ties to even.
    """
    finite = F.col("rate").isNotNull() & ~F.isnan("rate") & (F.abs("rate") != F.lit(float("inf")))
    rates = batches.where((F.col("num_input_rows") > 0) & finite & (F.col("rate") != 0))
    # Equal rates are one row from here on; kept, since ranking reads them more than once.
    counted = rates.groupBy(group, "rate").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranked = ranking.running_totals(counted, [group], "rate", weight="n", out="upto", total_out="m")
    m = F.col("m")
    j = F.least(F.greatest(F.floor(F.lit(9) * (m + 1) / 10), F.lit(1)), m - 1)
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("rate")))
    stats = ranked.groupBy(group, "m", j.alias("j")).agg(
        F.max("rate").alias("max"),
        at(F.floor((m + 1) / 2)).alias("mid_low"),
        at(F.ceil((m + 1) / 2)).alias("mid_high"),
        at(j).alias("p90_low"),
        at(j + 1).alias("p90_high"),
    )
    d = F.lit(9) * (m + 1) - F.lit(10) * F.col("j")
    return stats.select(
        group,
        F.bround((F.col("mid_low") + F.col("mid_high")) / 2, 1).alias("median"),
        F.bround("max", 1).alias("max"),
        F.when(m >= 2, F.bround((F.col("p90_low") * (F.lit(10) - d) + F.col("p90_high") * d) / 10, 1)).alias("p90"),
    )


def phases(batches: DataFrame, group: str = "log_name", whole: str = "triggerExecution") -> DataFrame:
    """Where busy batches spend their time, per group and phase: batches, total and 95th percentile in ms, share of batch time.

    Durations that are not whole numbers are skipped; of a phase that a line names twice
    the last counts. The share is taken of the group's total for the phase ``whole``, which
    is the batch itself; null without one. Phases may overlap or leave gaps.
    """
    last = lambda name: F.element_at(F.filter(F.map_entries("duration_ms"), lambda e: e["key"] == name), -1)
    named = F.transform(F.array_distinct(F.map_keys("duration_ms")), last)
    entries = batches.where(F.col("num_input_rows") > 0).select(group, F.explode(named).alias("e"))
    ms = F.try_variant_get("e.value", "$", "double")
    is_number = ~F.schema_of_variant("e.value").isin("STRING", "BOOLEAN")
    times = entries.where(is_number & (ms == F.floor(ms))).select(group, F.col("e.key").alias("phase"), ms.cast("bigint").alias("ms"))
    totals = times.groupBy(group, "phase").agg(F.count(F.lit(1)).alias("batches"), F.sum("ms").alias("total_ms"))
    batch_time = totals.where(F.col("phase") == whole).select(group, F.nullif("total_ms", F.lit(0)).alias("batch_ms"))
    slow = ranking.percentiles(times, [group, "phase"], "ms", {"p95_ms": 95})
    return totals.join(slow, [group, "phase"]).join(batch_time, group, "left").select(
        group, "phase", "batches", "total_ms", "p95_ms", (F.col("total_ms") / F.col("batch_ms")).alias("share")
    )


def summary(batches: DataFrame, group: str = "log_name") -> DataFrame:
    """Batch counts and rate statistics per group; groups without busy rates get null rates."""
    return batch_counts(batches, group).join(rate_stats(batches, group), group, "left").select(
        group, "batches", "busy_batches", "total_rows", "median", "max", "p90"
    )
