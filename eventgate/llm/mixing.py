"""Mixing sources to target weights by Sainte-Lague apportionment of equal-word blocks.

The mix has as many words as the corpus. It is made of blocks of equal size, and
each source gets blocks by the highest quotients of its target, target / (2k + 1).
A source's documents are dealt by a seeded hash into shards of bounded size; its
blocks are apportioned over them the same way, and each shard gives its quota from
its documents in seeded order, starting over when the quota exceeds one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventgate.llm.tables import documents, free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20
MAX_PASSES = 3
SEED = 17


def apportion(frame: DataFrame, group: list[str], weight: str, seats: str, order: str) -> DataFrame:
    """``frame`` with ``quota``: the ``seats`` of its group shared by highest quotients of ``weight``.

    Ties go to the smaller ``order``. Every row surely gets the seats it has under a
    divisor that is a little too large, and none beyond those under one a little too
    small; only the few quotients between the two are ranked.
    """
    rows = Window.partitionBy(*group)
    total, half = F.sum(weight).over(rows), F.count(F.when(F.col(weight) > 0, 1)).over(rows) / 2
    seats_under = lambda n: F.when(F.col("_all") > 0, F.floor(F.col(weight) * F.greatest(n, F.lit(0)) / F.col("_all") + 0.5)).otherwise(0)
    bounds = (
        frame.withColumns({"_all": total, "_half": half})
        .withColumns({"_low": seats_under(F.col(seats) - F.col("_half")), "_high": seats_under(F.col(seats) + F.col("_half"))})
        .withColumn("_left", F.col(seats) - F.sum("_low").over(rows))
    )
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), order)
    won = (
        bounds.filter("_high > _low")
        .withColumn("_k", F.explode(F.sequence("_low", F.col("_high") - 1)))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_k") + 1))
        .withColumn("_rank", F.row_number().over(ranked))
        .filter("_rank <= _left")
        .groupBy(*group, order)
        .agg(F.count("*").alias("_won"))
    )
    return bounds.join(won, [*group, order], "left").select(
        *frame.columns, (F.col("_low") + F.coalesce("_won", F.lit(0))).alias("quota")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: columns source, place, source_size and target.

    Sources in order of code points, null last, weigh 1, 2, 3 and again. A source
    gives at most ``MAX_PASSES`` times its size; what it cannot give is shared by the
    others by weight. Taking the sources by the level at which they are exhausted,
    those before the first that can give its share are the ones that stop early.
    """
    one = Window.partitionBy("all")
    weighed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("all", F.lit(0))
        .withColumn("place", F.row_number().over(one.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", (F.col("place") - 1) % 3 + 1)
        .withColumn("limit", MAX_PASSES * F.col("source_size"))
    )
    full_at = one.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier = full_at.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(one) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("weight").over(
        full_at.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        weighed.withColumn("level", level)
        .withColumn("open_level", F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level")))
        .withColumn("final", F.first("open_level", ignorenulls=True).over(full_at.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("all", "source", "place", "source_size", F.least(F.col("limit").cast("double"), F.col("final") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, source, text) the mix takes, repeats counted.

    A null text has no words; rows without a source form a source of their own. Rows
    that repeat an id are taken one after the other. Returns doc_id, size,
    source_size, target (of its source) and taken. The same rows and seed always
    give the same mix.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    targets = source_targets(sizes).withColumn("blocks", F.round(F.sum("source_size").over(Window.partitionBy("all")) / BLOCK_WORDS))
    sources = stored(apportion(targets, ["all"], "target", "blocks", "place"), "sources")
    named = sources.withColumnRenamed("source", "name")
    dealt = sizes.join(named, sizes["source"].eqNullSafe(named["name"])).select(
        "doc_id", "size", "place", "source_size", "target", "quota", F.xxhash64(F.lit(seed), "doc_id").alias("turn")
    ).withColumn("shard", F.pmod("turn", F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS)))
    shards = dealt.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("blocks"))
    quotas = stored(apportion(shards, ["place"], "shard_size", "blocks", "shard"), "quotas").select(
        "place", "shard", "shard_size", F.least(F.col("quota") * BLOCK_WORDS, MAX_PASSES * F.col("shard_size")).alias("words")
    )
    before = Window.partitionBy("place", "shard").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - F.col("passes") * F.col("shard_size")
    return (
        dealt.join(quotas, ["place", "shard"])
        .withColumns({"begin": F.coalesce(F.sum("size").over(before), F.lit(0)), "passes": passes})
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("passes") * F.col("size") + F.least(F.greatest(rest - F.col("begin"), F.lit(0)), F.col("size"))).cast("long").alias("taken"),
        )
    )


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix takes its words, to the nearest whole document.

    Documents of which the mix takes less than half once are left out; all columns stay as they are.
    """
    copy, times_name = free_name(docs, "copy"), free_name(docs, "times")
    times = (
        mix(docs)
        .select(F.col("doc_id").alias("_mixed_id"), F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("n"))
        .groupBy("_mixed_id")
        .agg(F.max("n").alias(times_name))
        .filter(F.col(times_name) > 0)
    )
    return (
        docs.join(times, docs["doc_id"].eqNullSafe(times["_mixed_id"]))
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times_name))))
        .select(*[docs[c] for c in docs.columns])
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(documents(spark, data_dir))
