"""Routing of checked rows: valid rows become table rows, the rest keep their bytes and reasons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions import clock


def route_valid(checked: DataFrame) -> DataFrame:
    """Rows with no error at all."""
    return checked.where(F.size("errors") == 0)


def route_invalid(checked: DataFrame) -> DataFrame:
    """Rows with at least one error; with ``route_valid`` it covers every row exactly once."""
    return checked.where(F.size("errors") > 0)


def valid_payloads(checked: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Position and the flattened payload fields of each valid row."""
    return route_valid(checked).select(
        "kafka_partition", "kafka_offset", *[F.col("payload").getField(f).alias(f) for f in fields]
    )


def project_table_rows(checked: DataFrame, event_fields: Sequence[str], as_of: dt.datetime | str) -> DataFrame:
    """Valid rows shaped as table rows: event fields, lineage, and the load's ``ingested_at``.

    Payload fields outside ``event_fields`` (newer optional fields) are dropped;
    values are not altered.
    """
    return route_valid(checked).select(
        *[F.col("payload").getField(f).alias(f) for f in event_fields],
        "kafka_partition",
        "kafka_offset",
        clock.timestamp_lit(as_of).alias("ingested_at"),
    )
