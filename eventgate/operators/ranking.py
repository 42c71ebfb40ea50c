"""Running totals in sort order without sending a whole group to one task.

``running_totals`` gives each row the sum of a weight over all rows of its
group that sort at or before it (with weight 1 this is the row's rank). The
sort column is cut into value buckets at approximate quantiles, so a large
group is spread over many buckets and tasks. Each (bucket, group) slice sums
its own rows in order; a small table of slice totals gives every slice the
total of the slices before it. Buckets are a pure function of the value, so
the result does not depend on how rows are partitioned or recomputed.

Exact order statistics (medians, percentiles) then reduce to picking the rows
whose running total crosses the wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def value_buckets(rows: DataFrame, order: str, buckets: int) -> Column:
    """Bucket number of each row's ``order`` value, cut at approximate quantiles."""
    if buckets <= 1:
        return F.lit(0)
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = sorted({c for c in rows.approxQuantile(order, probabilities, 1.0 / (4 * buckets)) if c is not None})
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col(order))) if cuts else F.lit(0)


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: str,
    weight: str | None = None,
    buckets: int | None = None,
    out: str = "running",
    total_out: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 if None) over the row's group up to and including the row.

    With ``total_out`` the group's whole sum is added too. There are as many buckets
    as the rows need to keep each near ROWS_PER_BUCKET. ``bucket`` may give
    a non-decreasing function of ``order`` to cut on instead of approximate
    quantiles (for instance fixed-width ranges of distinct integers, which
    bound the rows per bucket without an extra pass). ``order`` must not be
    null. Rows tied on ``order`` are counted in an arbitrary order, which
    leaves any value picked by rank unchanged.
    """
    keys = list(groups)
    w = (F.col(weight) if weight is not None else F.lit(1)).cast("bigint")
    if bucket is None and buckets is None:
        buckets = rows.count() // ROWS_PER_BUCKET + 1
    cut = bucket if bucket is not None else value_buckets(rows, order, buckets)
    sliced = rows.withColumn("_w", w).withColumn("_bucket", cut)
    totals = sliced.groupBy("_bucket", *keys).agg(F.sum("_w").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        "_bucket",
        *keys,
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_total").over(whole).alias("_group_total"),
    )
    within = Window.partitionBy("_bucket", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum("_w").over(within))
    result = local.join(offsets, ["_bucket", *keys]).withColumn(out, F.col("_before") + F.col("_local"))
    if total_out is not None:
        result = result.withColumn(total_out, F.col("_group_total"))
    return result.drop("_w", "_bucket", "_before", "_local", "_group_total")


def percentiles(rows: DataFrame, groups: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles of a whole-number column per group: one column for each name in ``percents``.

    Each is the smallest value that at least so many in 100 of the group's values do not
    exceed. Values are counted first and ranked in ranges of 1,024, so a large group is
    ranked in many small slices. Nulls are left out.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counted.withColumns({f"_group_{k}": F.struct(g) for k, g in enumerate(groups)}).drop(*groups),
                            [f"_group_{k}" for k in range(len(groups))], value, weight="_n", out="_upto", total_out="_all",
                            bucket=F.floor(F.col(value) / 1024))
    picks = [F.min(F.when(100 * F.col("_upto") >= percent * F.col("_all"), F.col(value))).alias(name) for name, percent in percents.items()]
    found = ranked.groupBy(*[f"_group_{k}" for k in range(len(groups))]).agg(*picks)
    return found.select(*[F.col(f"_group_{k}")[g].alias(g) for k, g in enumerate(groups)], *percents)
