"""Deduplication within a load and insert-if-absent against the event table.

``first_per_key`` is a grouped ``min`` over a struct led by the ordering
columns. Spark runs it as a sort-based aggregate with a partial step, so rows
are combined map-side before the shuffle: a key holding a large share of the
rows is reduced in every task and never lands whole in one.

``insert_if_absent`` is the insert-only merge written as an anti-join, which Spark
plans from the measured sizes of both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the lowest ``order`` values.

    Rows sharing the key and every ``order`` value must be equal; any of them
    is kept.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("first")
    return rows.groupBy(key).agg(best).select(key, *[F.col("first").getField(c).alias(c) for c in list(order) + rest]).select(
        *rows.columns
    )


def insert_if_absent(rows: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is absent from ``existing_keys``; the first write wins.

    ``existing_keys`` is a one-column DataFrame of the table's keys, already
    limited to the lookup horizon. Null keys match nothing.
    """
    return rows.join(existing_keys.where(F.col(key).isNotNull()), key, "left_anti")


def drop_repeats(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``rows`` without later copies: of each repeated ``key`` only the row with the lowest ``order`` values stays.

    Rows with a null key all stay. Only keys are exchanged to find the repeated ones, and
    then the few rows that have them; the others never move.
    """
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(key)
    return rows.join(repeated, key, "left_anti").unionByName(first_per_key(rows.join(repeated, key, "left_semi"), key, order))


def latest_states(events: DataFrame, key: str, time: str, order: Sequence[str], values: Sequence[str], event_key: str) -> DataFrame:
    """The current state of each ``key``: ``values`` and ``time`` of its latest event, whatever order the events come in.

    Ties in ``time`` go to the highest ``order`` columns, then the highest values, nulls
    lowest. Also gives ``first_<time>`` and ``events``, the number of distinct non-null
    ``event_key`` values, which a repeated event does not raise.
    """
    latest = F.max(F.struct(time, *order, *values)).alias("latest")
    return events.groupBy(key).agg(latest, F.min(time).alias(f"first_{time}"), F.count_distinct(event_key).alias("events")).select(
        key, *[F.col("latest")[c].alias(c) for c in (*values, time)], f"first_{time}", "events"
    )
