"""Quality rules on whole documents, with lines judged by how many documents of a host share them.

Each text is measured by itself (words, symbols, repeated lines and phrases). Its
lines are also hashed, in lower case with digits and white space evened out, and
the distinct documents with each line are counted per host, here the source. Lines
above the limit are boilerplate; a document that loses most of its words with them
is rejected. Copies of one whole text count as one document, so a text is not
rejected for having been copied; texts that differ in any word count each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import words as w
from eventgate.llm.tables import documents, free_name, stored

LINE_LIMIT = 20
LEAST_LEFT = 0.2
LEAST_WORDS = 10
MOST_REPEATED = 20
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
EVENED = w.LOWER.copy()
EVENED[48:58] = 48
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = (
    "doc_id long, host string, exact long, words_key long, " + "".join(f"{m} long, " for m in MEASURES) + "lines array<struct<line: long, words: int>>"
)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen_before(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks for keys that occurred earlier in the same text, and for those that occur there at least twice."""
    order = np.lexsort((key, text))  # stable: earlier places first
    same = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, several = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return later, several


def line_spans(data: np.ndarray, offsets: np.ndarray, found: w.Words) -> tuple[np.ndarray, ...]:
    """The lines that hold a word: byte start and end, first word and the word after the last."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:][data == 10] = True
    cuts = np.flatnonzero(edge)
    line = np.searchsorted(cuts, found.start, side="right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    own = line[first]
    end = cuts[np.minimum(own + 1, len(cuts) - 1)]
    return cuts[own], end - (data[end - 1] == 10), first, np.append(first[1:], len(line))


def _line_keys(data: np.ndarray, found: w.Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A key for each line from its words in lower case, with every digit as 0."""
    return w.span_keys(w.span_keys(EVENED[data], found.start, found.end) >> np.uint64(1), first, last).view(np.int64)


def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The measures and lines of each text of a batch (doc_id, host, exact, text)."""
    data, offsets = w.text_bytes(batch["text"])
    n = batch.num_rows
    found = w.find_words(data, offsets)
    counts = np.bincount(found.text, minlength=n)
    solid = ~w.IS_SPACE[data] & ((data & 0xC0) != 0x80)
    key, place = w.windows(found.key, found.text, WINDOW)
    _, several = _seen_before(found.text[place], key)
    covered = np.zeros(len(found.key) + 1, np.int64)
    np.add.at(covered, place[several], 1)
    np.add.at(covered, place[several] + WINDOW, -1)
    repeated = np.bincount(found.text, weights=np.cumsum(covered)[:-1] > 0, minlength=n).astype(np.int64)
    if len(found.key):
        start, end, first, last = line_spans(data, offsets, found)
        text = found.text[first]
        later, _ = _seen_before(text, w.span_keys(data, start, end))
        line = _line_keys(data, found, first, last)
    else:
        text, first, last, later, line = (np.zeros(0, np.int64),) * 5
    lines = np.bincount(text, minlength=n)
    begin = np.cumsum(lines) - lines
    words_key = w.span_keys(found.key >> np.uint64(1), np.cumsum(counts) - counts, np.cumsum(counts)).view(np.int64)
    rows = pa.StructArray.from_arrays(
        [pa.array(line), pa.array((last - first).astype(np.int32))], ["line", "words"]
    )
    columns = [batch["doc_id"], batch["host"], batch["exact"], words_key, counts, _sums(solid, offsets), _sums(SYMBOLS[data], offsets),
               np.bincount(text, weights=later, minlength=n).astype(np.int64), repeated,
               pa.ListArray.from_arrays(pa.array(np.append(begin, len(line)).astype(np.int32)), rows)]
    names = ["doc_id", "host", "exact", "words_key", *MEASURES, "lines"]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(measure, w.parts(batches))

    rows = docs.select("doc_id", F.col("source").alias("host"), F.xxhash64("text").alias("exact"), "text").mapInArrow(run, MEASURED)
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "measures")


def frequent_lines(measured: DataFrame, limit: int) -> DataFrame:
    """Lines found in more than ``limit`` distinct documents of a host."""
    return (
        measured.select("host", "words_key", F.explode("lines.line").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .count()
        .filter(F.col("count") > limit)
        .select("host", "line")
    )


def _judged(docs: DataFrame, limit: int, least_left: float) -> DataFrame:
    """The result of :func:`judge` with host and exact, a key of the text as it stands."""
    measured = _measured(docs)
    frequent = stored(frequent_lines(measured, limit), "lines").withColumnsRenamed({"host": "of_host", "line": "of_line"})
    lines = measured.select("row", "host", F.explode("lines").alias("at")).select("row", "host", "at.line", "at.words")
    lost = (
        lines.join(frequent, (F.col("line") == F.col("of_line")) & F.col("host").eqNullSafe(F.col("of_host")))
        .groupBy("row")
        .agg(F.sum("words").alias("lost_words"), F.collect_set("line").alias("lost_lines"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = F.col("n_words") - F.col("lost_words") < least_left * F.col("n_words")
    return (
        measured.join(lost, "row", "left")
        .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
        .select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "lost_words", "lost_lines", "host", "exact")
    )


def judge(docs: DataFrame, limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, source, text; other columns are ignored).

    A null text has no words and fails. Rows without a source share one host. Each
    row is judged by itself, also where ids are null or repeat. Returns doc_id,
    the measures, base_failed, lost_words (in frequent lines), lost_lines (their
    keys) and kept.
    """
    return _judged(docs, limit, least_left).drop("host", "exact")


def _without(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch without its last column, and without the lines named there in its texts."""
    names, lost_lines = batch.schema.names[:-1], batch.column(batch.num_columns - 1)
    if lost_lines.null_count == len(lost_lines):
        return pa.record_batch(batch.columns[:-1], names)
    texts = []
    for text, lost in zip(batch["text"].to_pylist(), lost_lines.to_pylist(), strict=True):
        if lost:
            data, offsets = w.text_bytes(pa.array([text]))
            found = w.find_words(data, offsets)
            start, end, first, last = line_spans(data, offsets, found)
            stays = np.ones(len(data), bool)
            gone = np.isin(_line_keys(data, found, first, last), lost)
            for a, b in zip(start[gone], end[gone], strict=True):
                stays[a : b + 1] = False
            text = data[stays].tobytes().decode()
        texts.append(text)
    return pa.record_batch([pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(names, batch.columns[:-1], strict=True)], names)


def clean(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and without frequent lines; other columns stay as they are."""
    lost = free_name(docs, "lost_lines")
    # Rows with the same id, source and text have the same verdict.
    verdict = (
        _judged(docs, LINE_LIMIT, LEAST_LEFT).filter("kept")
        .groupBy(F.col("doc_id").alias("judged_id"), "host", "exact").agg(F.first("lost_lines").alias(lost))
    )
    same = docs["doc_id"].eqNullSafe(verdict["judged_id"]) & docs["source"].eqNullSafe(verdict["host"]) & (F.xxhash64(docs["text"]) == verdict["exact"])
    kept = docs.join(verdict, same).select(*[docs[c] for c in docs.columns], verdict[lost])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _without(batch)

    return kept.mapInArrow(run, docs.schema)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, data_dir)).drop("lost_lines")
