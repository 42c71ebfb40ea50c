"""A quality classifier that learns from few labels by co-training two views of each document.

One view is the text's content, as frequencies of byte pairs; the other is what is
known about the page without reading it: source, language, length and layout. A
logistic model of each view labels documents it is sure of for the other, over a few
rounds. Both are then calibrated on labelled documents that neither has seen, and
combined.

Every document without a label takes part in each round: its views are stored once, in
a compact form, and each step of the fit adds up slopes and curvatures over all of
them, so that only matrices of a fixed size reach Spark's driver. Of the labelled
documents a bounded sample is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import words as w
from eventgate.llm.tables import documents, stored

MOST_LABELLED = 10_000
ROUNDS = 4
SURE = 0.97
MOST_STEPS = 30
SETTLED = 0.01  # no weight moves further than this
BATCH_ROWS = 4_000
ADDERS = 8  # tasks that add up the sums of all others
CONTENT = 256
KINDS = 32
PAGE = 2 * KINDS + 5
RESULT = "doc_id long, content_score double, page_score double, quality double, kept boolean"
Views = tuple[np.ndarray, np.ndarray]


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The content view and the page view of each row (text, source_kind, lang_kind), one row of numbers each."""
    data, offsets = w.text_bytes(batch["text"])
    n, size = batch.num_rows, np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    lower = w.LOWER[data].astype(np.int64)
    same = text[1:] == text[:-1]
    pair = ((lower[:-1] * 256 + lower[1:]) * 40503 >> 7) % CONTENT
    content = np.bincount((text[1:] * CONTENT + pair)[same], minlength=n * CONTENT).reshape(n, CONTENT)
    content = np.sqrt(content / np.maximum(content.sum(1, keepdims=True), 1))
    count = lambda marks: np.bincount(text[marks], minlength=n)
    lines, spaces = count(data == 10) + 1, count(w.IS_SPACE[data]) + 1
    page = np.zeros((n, PAGE))
    for k, name in enumerate(("source_kind", "lang_kind")):
        page[np.arange(n), k * KINDS + batch[name].to_numpy(zero_copy_only=False)] = 1
    page[:, 2 * KINDS :] = np.stack([np.log1p(size), np.log(lines), np.log(spaces), np.log1p(size / lines), np.log1p(size / spaces)], 1) / 5
    return content, page


def margin(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The log-odds a model gives to each row."""
    return np.clip(rows @ weights[:-1] + weights[-1], -30, 30)


def chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def sums(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a step of a fit needs to know about labelled rows; the sums of several sets of rows can be added.

    The first lines are the curvature, then come the slope and a line that holds the loss.
    """
    x = np.column_stack([rows, np.ones(len(rows))])
    log_odds = margin(rows, weights)
    good = chance(log_odds)
    loss = np.full(x.shape[1], (np.logaddexp(0, log_odds) - labels * log_odds).sum())
    return np.vstack([(x * (good * (1 - good))[:, None]).T @ x, x.T @ (labels - good), loss])


class Fit:
    """Weights of a logistic model, the last one for the constant, moved by Newton's method until they settle."""

    def __init__(self, weights: np.ndarray, ridge: float = 0.1):
        self.weights = self.best = weights
        self.least, self.settled = np.inf, False
        self.hold = np.full(len(weights), ridge)
        self.hold[-1] = 1e-3

    def advance(self, total: np.ndarray) -> None:
        """One step, given the sums of all rows at ``weights``; a step that made things worse is halved."""
        loss = total[-1, 0] + self.hold @ self.weights**2 / 2
        if loss > self.least:
            self.weights = (self.best + self.weights) / 2
        else:
            self.best, self.least = self.weights, loss
            self.weights = self.best + np.linalg.solve(total[:-2] + np.diag(self.hold), total[-2] - self.hold * self.best)
        self.settled = bool(np.abs(self.weights - self.best).max() < SETTLED)


def fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The weights for a few labelled rows."""
    model = Fit(np.zeros(rows.shape[1] + 1))
    for _ in range(MOST_STEPS):
        if not model.settled:
            model.advance(sums(rows, labels, model.weights))
    return model.best


@dataclass
class Model:
    """Weights of both views, of their calibrations and of the combination."""

    views: list[np.ndarray]
    calibrations: list[np.ndarray]
    combination: np.ndarray

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probability of good quality by content, by page and by both."""
        each = [margin(margin(x, v)[:, None], c) for x, v, c in zip(views, self.views, self.calibrations, strict=True)]
        return chance(each[0]), chance(each[1]), chance(margin(np.column_stack(each), self.combination))


def taught(views: Views, teachers: list[np.ndarray], pupils: list[np.ndarray]) -> list[np.ndarray]:
    """For each view the sums over those rows that the other view's teacher is sure of, with its labels."""
    out = []
    for view, pupil in enumerate(pupils):
        good = chance(margin(views[1 - view], teachers[1 - view]))
        sure = (good >= SURE) | (good <= 1 - SURE)
        out.append(sums(views[view][sure], (good[sure] > 0.5).astype(float), pupil))
    return out


def co_train(labelled: Views, labels: np.ndarray, teach: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]]) -> Model:
    """Fit both views; every third labelled row is held back for calibration.

    ``teach`` takes the teachers and the pupils, and returns ``taught`` of all rows without a label.
    """
    held = np.arange(len(labels)) % 3 == 0
    views = [fit(x[~held], labels[~held]) for x in labelled]
    for _ in range(ROUNDS - 1):
        fits = [Fit(v) for v in views]
        for _ in range(MOST_STEPS):
            if all(f.settled for f in fits):
                break
            more = teach(views, [f.weights for f in fits])
            for x, f, unlabelled in zip(labelled, fits, more, strict=True):
                if not f.settled:
                    f.advance(sums(x[~held], labels[~held], f.weights) + unlabelled)
        views = [f.best for f in fits]
    margins = [margin(x[held], v)[:, None] for x, v in zip(labelled, views, strict=True)]
    calibrations = [fit(m, labels[held]) for m in margins]
    each = np.column_stack([margin(m, c) for m, c in zip(margins, calibrations, strict=True)])
    return Model(views, calibrations, fit(each, labels[held]))


def _inputs(docs: DataFrame) -> DataFrame:
    kind = lambda name: F.pmod(F.xxhash64(name), F.lit(KINDS)).cast("int").alias(f"{name}_kind")
    return docs.select("doc_id", "text", kind("source"), kind("lang"))


def pack(views: Views) -> pa.Array:
    """Both views of each row as one binary value of half-precision numbers."""
    return pa.array([r.tobytes() for r in np.column_stack(views).astype(np.float16)], pa.binary())


def unpack(rows: pa.Array | pa.ChunkedArray) -> Views:
    numbers = np.frombuffer(b"".join(rows.to_pylist()), np.float16).reshape(-1, CONTENT + PAGE).astype(np.float64)
    return numbers[:, :CONTENT], numbers[:, CONTENT:]


def _teach(rows: DataFrame, teachers: list[np.ndarray], pupils: list[np.ndarray]) -> list[np.ndarray]:
    """``taught`` of all ``rows`` (row). Each task adds up its own, a few tasks add up those, and their sums reach the driver."""
    shapes = [(len(p) + 2, len(p)) for p in pupils]
    joined = lambda totals: np.concatenate([t.ravel() for t in totals])
    batch = lambda total: pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(a * b for a, b in shapes))
        for part in batches:
            for start in range(0, part.num_rows, BATCH_ROWS):
                total += joined(taught(unpack(part["row"].slice(start, BATCH_ROWS)), teachers, pupils))
        yield batch(total)

    def then(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(a * b for a, b in shapes))
        for part in batches:
            for one in part["total"]:
                total += np.frombuffer(one.as_buffer())
        yield batch(total)

    found = rows.select("row").mapInArrow(first, "total binary").repartition(ADDERS).mapInArrow(then, "total binary").collect()
    total = np.sum([np.zeros(sum(a * b for a, b in shapes)), *(np.frombuffer(r["total"]) for r in found)], axis=0)
    cut = np.split(total, [shapes[0][0] * shapes[0][1]])
    return [t.reshape(s) for t, s in zip(cut, shapes, strict=True)]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most MOST_LABELLED labelled rows of ``docs`` and on all its rows without a label.

    ``labels`` has doc_id and quality (0 or 1; other rows are ignored, and of several for
    one document the largest counts). All rows with a labelled doc_id have its label; rows
    without an id have none. The sample takes the labelled rows whose ids have the smallest hashes.
    """

    def viewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.parts(batches):
            yield pa.record_batch([part["doc_id"], pack(features(part))], ["doc_id", "row"])

    marks = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = stored(_inputs(docs).mapInArrow(viewed, "doc_id long, row binary").join(marks, "doc_id", "left"), "views")
    known = rows.filter("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "row").limit(MOST_LABELLED).toArrow()
    others = rows.filter("label is null")
    return co_train(unpack(known["row"]), known["label"].to_numpy(), lambda teachers, pupils: _teach(others, teachers, pupils))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Probability of good quality for each row of ``docs`` (doc_id, text, source, lang; other columns are ignored).

    ``quality`` combines both views; ``kept`` says whether it is at least one half. A
    null text counts as empty, and a null source or language is a kind of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.parts(batches):
            content, page, both = model.scores(features(part))
            yield pa.record_batch([part["doc_id"], *map(pa.array, (content, page, both, both >= 0.5))], ["doc_id", "content_score", "page_score", "quality", "kept"])

    return _inputs(docs).mapInArrow(run, RESULT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the ``labels`` table."""
    docs = documents(spark, data_dir)
    return score(docs, train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")))
