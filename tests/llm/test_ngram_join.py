import random

import pyarrow as pa
import pytest

from eventgate.llm import ngram_join
from eventgate.llm.components import components


def groups(rows, width, percent):
    """Every pair compared, then joined up."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    least = {i: i for i in sets}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((top(x), top(y)))
                least[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def made_up_texts(seed):
    """Random word lists, each with copies that have some words exchanged, cut or added."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)] + ["Ä", "É"]
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two\t", "a b c", "a b c d"]
    for size in (3, 4, 5, 6, 8, 10, 12, 15, 20, 30, 45, 60, 100, 160, 400):
        for _ in range(3):
            base = [pick.choice(vocabulary) for _ in range(size)]
            for _ in range(6):
                copy = list(base)
                for _ in range(pick.randint(0, 1 + size // 40)):
                    place = pick.randrange(len(copy))
                    copy[place : place + pick.randint(0, 2)] = [pick.choice(vocabulary)] * pick.randint(0, 2)
                texts.append(" ".join(copy))
    pick.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("seed", "width", "percent", "pair_cost"), [(1, 3, 90, 0.001), (2, 5, 80, 0.001), (3, 1, 60, 0.001), (4, 2, 80, 1000.0)]
)
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, seed, width, percent, pair_cost):
    monkeypatch.setattr(ngram_join, "PAIR_COST", pair_cost)  # a high cost makes bands of larger sets leave members out
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_similar(docs, width, percent).collect()}
    assert got == groups(rows, width, percent)


def test_wide_segments_are_used_where_pairs_cost_more(monkeypatch):
    assert not ngram_join.Bands(80, {}, 1000).leave_out.any()
    monkeypatch.setattr(ngram_join, "PAIR_COST", 1000.0)
    assert ngram_join.Bands(80, dict.fromkeys(range(20), 1000), 1000).leave_out.any()


def test_entries_do_not_grow_with_the_number_of_documents():
    texts = [" ".join(f"w{i}-{k}" for k in range(300)) for i in range(20)]
    batch = pa.record_batch([pa.array(range(20)), pa.array(texts)], ["doc_id", "text"])
    few, many = (ngram_join.index_entries(batch, 5, ngram_join.Bands(80, dict.fromkeys(range(20), n), 1000)) for n in (20, 500_000))
    assert many.num_rows == few.num_rows < 20 * 150
    assert len(many["entry"].unique()) == many.num_rows  # texts without a common word never meet


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None), (3, "A b c d e f")], "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.link_similar(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, None), (2, 0, 2), (3, 2, 1)], key=str)
    assert ngram_join.link_similar(docs.limit(0)).count() == 0
    assert sorted(r.doc_id for r in ngram_join.drop_similar(docs).collect()) == [2, 3]


def test_rows_that_share_an_id_are_decided_one_by_one(spark):
    rows = [(1, "a b c d e f"), (5, "A b c d e f"), (5, "one two three four five six"), (None, "a b c d e F"), (None, "no other text is like this one"), (None, None)]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, own_id int")
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r.own_id for r in kept.collect()) == [0, 2, 4, 5]
    assert ngram_join.drop_similar(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(20, 40)] + [(5, 39), (60, 61), (60, 60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([5, 7, *range(20, 40)], 5), 60: 60, 61: 60}
