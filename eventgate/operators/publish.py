"""Keyed publishing: frames keyed by member, one member always in one topic partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def partition_for_key(key: Column, partitions: int, spread: Column | None = None) -> Column:
    """A stable partition in ``0..partitions-1`` from the key bytes alone.

    Equal keys always map to the same partition, run after run (xxHash64 with a
    fixed seed). Null keys are spread by ``spread`` (for instance the value)
    rather than piling onto one partition.
    """
    keyed = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    if spread is None:
        return keyed
    return F.when(key.isNotNull(), keyed).otherwise(F.pmod(F.xxhash64(spread), F.lit(partitions)).cast("int"))
