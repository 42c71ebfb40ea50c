import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventgate.llm import word_model as m

lower = lambda t: re.sub("[A-Z]", lambda x: x[0].lower(), t or "")
split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]


def test_counts_and_base_score(spark):
    texts = [None, "", " \n", "A", "the cat sat", "The CAT ran É é", "x" * 5000, "the the the the"] * 8 + ["only here"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, shard int")
    held = [zlib.crc32(str(k).encode()) % 10 == 0 for k in range(len(texts))]
    counts = Counter(t for k, text in enumerate(texts) if not held[k] for t in split(text))
    total = sum(counts.values())
    for r in m.score_documents(docs.repartition(3)).collect():
        row = split(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in row)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(row), sum(counts[t] > 0 for t in row), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert m.score_documents(docs.limit(0)).count() == 0


def test_chances_sum_to_one():
    rng = np.random.default_rng(1)
    word, context = np.divmod(np.arange(50 * 6), 6)
    n = rng.integers(0, 40, len(word)) * (word < 49)  # the last word is never seen
    types, tables = 49, np.minimum(n, 1)
    for _ in range(3):
        customers = np.bincount(word, tables).astype(int)
        shared = m.seat(customers, np.full(50, 0.5), rng)
        above = m.chance(customers, shared, customers.sum(), shared.sum(), 1 / (types + 1))
        assert np.isclose(above.sum(), 1)
        totals = np.bincount(context, n)[context], np.bincount(context, tables)[context]
        chance = m.chance(n, tables, *totals, above[word])
        assert np.allclose(np.bincount(context, chance), 1)
        tables = m.seat(n, (m.STRENGTH + m.DISCOUNT * totals[1]) * above[word], rng)


def test_the_whole_word_before_counts(spark):
    """Two words that end alike are followed by different ones; the texts are made up."""
    texts = ["melon red", "lemon sour"] * 40 + ["melon sour", "lemon red"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    score = {texts[r.doc_id]: r.score for r in m.score_documents(docs).collect()}
    assert min(score["melon red"], score["lemon sour"]) > max(score["melon sour"], score["lemon red"]) + 0.5


def test_tables_follow_the_seating_rule():
    rng = np.random.default_rng(2)
    for customers, new in ((2, 0.5), (30, 3.0)):
        want = []
        for _ in range(4000):
            tables = 1
            for seated in range(1, customers):
                tables += rng.random() < new / (new + seated - m.DISCOUNT * tables)
            want.append(tables)
        got = m.seat(np.full(4000, customers), np.full(4000, new), rng)
        assert abs(got.mean() - np.mean(want)) < 0.15


def test_many_customers_are_seated_in_few_steps(monkeypatch):
    rng, draws, draw = np.random.default_rng(3), [], m._draw
    monkeypatch.setattr(m, "_draw", lambda seeds: draws.append(len(seeds)) or draw(seeds))
    for customers, new in ((3_000, 0.5), (3_000, 40.0), (3_000, 2_000.0)):
        want = np.ones(1000)
        for seated in range(1, customers):
            want += rng.random(1000) < new / (new + seated - m.DISCOUNT * want)
        got = m.seat(np.full(4000, customers), np.full(4000, new), rng)
        assert got.mean() == pytest.approx(want.mean(), rel=0.03) and got.std() == pytest.approx(want.std(), rel=0.2)
    assert len(draws) < 300


def test_beats_single_words_on_held_out_texts(spark, data_root):
    rows = [r for r in m.document_scores(spark, f"{data_root}/sf0.01").collect() if r.held_out]
    assert len(rows) > 50 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
