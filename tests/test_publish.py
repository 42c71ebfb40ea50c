"""Keyed partitioning is a fixed function of the key bytes."""

from pyspark.sql import functions as F

from eventgate.operators import publish


def test_partition_of_a_key_never_changes(spark):
    # Member keys made up for the test; the expected partitions pin xxHash64 with its fixed seed.
    keys = [b"MBR1000019", b"MBR9400017", b"", b"\xff\x00"]
    df = spark.createDataFrame([(k,) for k in keys], "key binary").repartition(3)
    got = {bytes(r.key): r.p for r in df.select("key", publish.partition_for_key(F.col("key"), 6).alias("p")).collect()}
    assert got == {b"MBR1000019": 2, b"MBR9400017": 3, b"": 0, b"\xff\x00": 4}


def test_null_keys_spread_by_value(spark):
    rows = [(None, bytes([i % 251, i // 251])) for i in range(600)]
    df = spark.createDataFrame(rows, "key binary, value binary")
    parts = {r.p for r in df.select(publish.partition_for_key(F.col("key"), 6, F.col("value")).alias("p")).collect()}
    assert parts == set(range(6))
