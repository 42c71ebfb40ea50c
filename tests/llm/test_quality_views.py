import random

import numpy as np

from eventgate.llm import quality_views as q


def weights_of(rows, labels):
    """A logistic model by Newton's method over all rows at once."""
    x = np.column_stack([rows, np.ones(len(rows))])
    hold = np.diag([*[0.1] * rows.shape[1], 1e-3])
    out = np.zeros(len(hold))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ out))
        out += np.linalg.solve((x.T * (p * (1 - p))) @ x + hold, x.T @ (labels - p) - hold @ out)
    return out


def test_all_documents_take_part_in_the_exchange(spark):
    draw = random.Random(5)
    text = lambda good: " ".join(draw.choice(("plain", "words", "here") if good or draw.random() < 0.1 else ("$$", "##", "buy")) for _ in range(draw.randint(5, 40)))
    rows = [(k, text(k % 3), f"s{(k % 3 > 0) + 2 * (draw.random() < 0.2)}", "en") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(5)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(90)], "doc_id long, quality int")
    got = q.train(docs, labels)

    table = q._inputs(docs).withColumn("hash", q.F.xxhash64("doc_id")).orderBy("hash").toArrow().combine_chunks().to_batches()[0]
    views = [x.astype(np.float16).astype(float) for x in q.features(table)]
    ids = table["doc_id"].to_numpy()
    fitted = np.flatnonzero(ids < 90)
    fitted = fitted[np.arange(90) % 3 > 0]
    truth, rest = (ids[fitted] % 3 > 0).astype(float), ids >= 90
    want = [weights_of(x[fitted], truth) for x in views]
    for _ in range(q.ROUNDS - 1):
        odds = [x @ v[:-1] + v[-1] for x, v in zip(views, want, strict=True)]
        sure = [rest & (np.abs(o) >= np.log(q.SURE / (1 - q.SURE))) for o in odds]
        assert all(s.sum() > 100 for s in sure)
        want = [weights_of(np.concatenate([x[fitted], x[s]]), np.concatenate([truth, o[s] > 0])) for x, s, o in zip(views, sure[::-1], odds[::-1], strict=True)]
    for one, other in zip(got.views, want, strict=True):
        assert np.abs(one - other).max() < 0.1


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = q.train(docs, labels.filter("doc_id % 4 <> 0"))
    rows = q.score(docs, model).join(labels.filter("doc_id % 4 = 0"), "doc_id").select("kept", labels["quality"]).collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert len(good) > 500 and len(bad) > 50
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.3, (sum(good) / len(good), sum(bad) / len(bad))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, "", "s", "en"), (None, "some words | here", "s", "en"), (2, "x" * 300_000, "t", "de")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, lang string, label int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (7, None)], "doc_id long, quality int")
    out = q.score(docs, q.train(docs, labels)).collect()
    assert len(out) == 4 and all(0 <= r.quality <= 1 for r in out)
    model = q.train(docs.limit(0), labels.limit(0))
    assert q.score(docs.limit(0), model).count() == 0 and q.score(docs, model).count() == 4
