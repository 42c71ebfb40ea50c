import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from eventgate.llm import repeated_spans as r
from eventgate.llm import words as w


def brute_force(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    for t in raw:
        gone = [False] * len(t)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = [True] * 200
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        yield len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()


def made_up_texts():
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefg é\n") for _ in range(n))
    passage, base = prose(450), prose(3000)
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "ab\0" * 300, base, base, base[:1500] + "X" + base[1500:], prose(900)]
    texts += [prose(rng.randrange(400)) + passage[rng.randrange(300) :] + prose(rng.randrange(400)) for _ in range(30)]
    exact = prose(400).encode()[:250].decode(errors="ignore")
    return texts + [prose(50) + exact[:n] + prose(50) for n in (150, 170, 190, 250, 250)] + [passage] * 3


def test_suffix_order():
    texts = [b"banana", b"ananas", b"", b"\0\0\0", b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaa"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    row, _ = r.symbols(data, offsets)
    key = r.packed(row)
    order, close = r.suffix_array(key)
    ends = np.flatnonzero(row == 0)
    suffix = lambda k: [*(int(s) + 1000 for s in row[k : ends[np.searchsorted(ends, k)]]), int(np.searchsorted(ends, k))]
    assert order.tolist() == sorted(range(len(row)), key=suffix)
    before, length = r.common_prefixes(row, key, order, close)
    for a, b in zip(order, order[1:], strict=False):
        x, y = suffix(a), suffix(b)
        common = next(k for k, (p, q) in enumerate(zip(x, y, strict=False)) if p != q)
        assert before[b] == a and length[b] == common


def test_against_all_strings(spark, monkeypatch):
    texts = made_up_texts()
    want = dict(enumerate(brute_force(texts)))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, shard int")
    for parts in (1, 7):
        got = {x.doc_id: tuple(x)[1:] for x in r.digests(r.remove_repeats(docs.repartition(parts))).collect()}
        assert got == want
    assert r.remove_repeats(docs.limit(0)).count() == 0


def test_spans_and_bytes_left(spark):
    passage = "".join(random.Random(7).choices("abcdefgh ", k=300))
    texts = {1: f"1é{passage}2", 2: f"{passage}34{passage}", 3: "alone", 4: None}
    got = {x.doc_id: x for x in r.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {k: [tuple(s) for s in x.spans] for k, x in got.items()} == {1: [(3, 303)], 2: [(0, 300), (302, 602)], 3: [], 4: []}
    assert {k: bytes(x.kept).decode() for k, x in got.items()} == {1: "1é2", 2: "34", 3: "alone", 4: ""}


def test_long_runs_of_one_character_in_two_shards():
    """Each shard holds a megabyte of dashes; opening all their runs takes little more memory than the text."""
    texts = pa.array(["x" + "-" * 1_000_000, "-" * 1000])
    data, offsets = w.text_bytes(texts)
    tracemalloc.start()
    first, last, piece, run = r.runs(data, offsets)
    place = r.piece_places(data, last)
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    assert len(first) > 900_000 and len(r._distinct(piece, run)[0]) < 300
    assert ((place >= last - 1) & (place + r.PIECE <= last - 1 + r.LENGTH)).all()


def test_dashes_across_tasks(spark):
    docs = spark.createDataFrame([(1, "a" + "-" * 300_000), (2, "-" * 300_000 + "b")], "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert {x.doc_id: (x.n_removed, bytes(x.kept)) for x in r.remove_repeats(docs).collect()} == {1: (300_000, b"a"), 2: (300_000, b"b")}
