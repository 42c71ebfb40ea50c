import re
from fractions import Fraction

import pytest

from eventgate.llm import mixing


def highest_quotients(weights, seats):
    quotas = dict.fromkeys(weights, 0)
    for _ in range(seats):
        best = min(quotas, key=lambda k: (-Fraction(weights[k], 2 * quotas[k] + 1), k))
        quotas[best] += 1
    return quotas


@pytest.mark.parametrize("seats", [0, 1, 2, 5, 17, 100])
def test_apportionment_by_highest_quotients(spark, seats):
    weights = {1: 53, 2: 24, 3: 23, 4: 0, 5: 1, 6: 23}
    frame = spark.createDataFrame([(0, k, w, seats) for k, w in weights.items()], "g int, k int, w long, seats long")
    got = {r.k: r.quota for r in mixing.apportion(frame, ["g"], "w", "seats", "k").collect()}
    assert got == highest_quotients(weights, seats)


def filled(sizes):
    """Targets by pouring: shared by weight, stopped at three times the size, the excess shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix(spark):
    words = lambda n: " \n".join(["w"] * n)
    rows = [(k, f"s{k % 5}", words(50 + k * 7 % 300), 1) for k in range(400)]
    rows += [(400, None, words(30), 1), (401, "é", words(9000), 1), (402, "z", None, 1), (403, "z", "", 1), (404, "s1", words(200000), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = [r.asDict() for r in mixing.mix(docs).collect()]
    assert sorted(r["doc_id"] for r in got) == list(range(405))
    source = {r[0]: r[1] for r in rows}
    sizes, taken = dict.fromkeys(source.values(), 0), dict.fromkeys(source.values(), 0)
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", rows[r["doc_id"]][2] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    target = filled(sizes)
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(target[s])
        assert abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS
    again = [r.asDict() for r in mixing.mix(docs.repartition(7)).collect()]
    assert sorted(again, key=lambda r: r["doc_id"]) == sorted(got, key=lambda r: r["doc_id"])


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string, _times int"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    empty = spark.createDataFrame([(1, None, None, 1), (None, "a", "", 1)], schema)
    assert sorted((r.size, r.taken, r.target) for r in mixing.mix(empty).collect()) == [(0, 0, 0.0), (0, 0, 0.0)]


def test_repeat_by_mix(spark):
    rows = [(k, f"s{k % 3}", "w " * 100, k) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int")
    out = mixing.repeat_by_mix(docs)
    assert out.columns == docs.columns
    count = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(count["s0"] - 50) <= 2 and abs(count["s1"] - 100) <= 2 and abs(count["s2"] - 150) <= 2
