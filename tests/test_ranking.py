"""Distributed running totals against a sorted Python list, with a hot group and ties."""

import random

from eventgate.operators import ranking


def test_running_totals_match_sorted_cumulative_sums(spark):
    rnd = random.Random(5)
    # Made-up rows: one group holds a third of them, values repeat.
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", rnd.randint(0, 50), rnd.randint(1, 4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, w int")
    got = ranking.running_totals(df, ["g"], "v", weight="w", buckets=16, out="run", total_out="tot").collect()
    by_group = {}
    for g, v, w in rows:
        by_group.setdefault(g, []).append((v, w))
    for r in got:
        values = by_group[r.g]
        assert r.tot == sum(w for _, w in values)
        below = sum(w for v, w in values if v < r.v)
        upto = sum(w for v, w in values if v <= r.v)
        assert below < r.run <= upto
    for g, values in by_group.items():
        totals = sorted(r.run for r in got if r.g == g)
        assert totals[-1] == sum(w for _, w in values) and len(set(totals)) == len(totals)


def test_running_totals_without_groups_and_empty_input(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 3, 3, 9]], "v int")
    got = sorted((r.v, r.running) for r in ranking.running_totals(df, [], "v", buckets=3).collect())
    assert [v for v, _ in got] == [1, 3, 3, 5, 9] and sorted(r for _, r in got) == [1, 2, 3, 4, 5]
    empty = spark.createDataFrame([], "v int")
    assert ranking.running_totals(empty, [], "v").count() == 0
