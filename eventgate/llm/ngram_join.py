"""Similarity join of documents by the Jaccard similarity of their word n-gram sets.

All n-grams are put in one order, by their hash. A set of s members lacks at most D of
them in a set that is similar enough, so of its first D + 1 members the other set has
at least one, and of its first 2 D + 1 at least D + 1. Those members are its index entries.

Passages that many documents hold crowd some entries with documents that are not
similar. So each set leaves out its most crowded entries, as many as leave one that
similar sets share: the least crowded one always stays. Sets that share an entry are
compared exactly.

Where n-grams are so common that this costs more, sets are indexed by segments instead.
The sets' universe is cut into segments by a hash, with a number of segments set per band
of set sizes, and each set is indexed by its segments, whole and with any one member left
out, because two similar sets must nearly agree on one segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventgate.llm import words as w
from eventgate.llm.components import components
from eventgate.llm.tables import documents, free_name, stored

WIDTH = 5
PERCENT = 80
LEAST_BITS = 64
# One comparison of two sets' sketches against the shuffle of one index entry.
PAIR_COST = 0.001
# How likely a document of the same band has a given n-gram that was not left out as crowded.
SHARED = 0.0005


def lacking(size, percent: int):
    """How many members of a set of ``size`` a similar one can lack at most."""
    return size * (100 - percent) // 100


class Bands:
    """Bands of set sizes, and which of them are cut into segments, with one member left out.

    ``documents`` is the number of sets per band; the more there are, the more of them
    share an entry by chance.
    """

    def __init__(self, percent: int, documents: dict[int, int], largest: int):
        self.percent = percent
        ratio = max(1.5, 100 / percent)
        lows = [1]
        while lows[-1] <= largest:
            lows.append(max(lows[-1] + 1, int(lows[-1] * ratio)))
        self.low = np.array([*lows, max(lows[-1] + 1, int(lows[-1] * ratio))])
        self.segments, self.leave_out = [], []
        for k in range(len(self.low) - 1):
            size = int(self.low[k + 1]) - 1
            differ = 2 * size * (100 - percent) // (100 + percent)
            typical = (int(self.low[k]) + size) / 2
            first, wide = 2 * lacking(size, percent) + 1, differ // 2 + 1
            # Segments that are empty in both sets agree too.
            by_chance = documents.get(k, 0) * PAIR_COST * np.array([first * SHARED, wide * math.exp(-typical / wide)])
            self.segments.append(wide)
            self.leave_out.append(differ > 0 and first + by_chance[0] > typical + wide + by_chance[1])
        self.segments, self.leave_out = np.array(self.segments), np.array(self.leave_out)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, side="right") - 1


def band_numbers(percent: int, sizes: DataFrame) -> Bands:
    """The bands for a table of set sizes; what reaches the driver is one row per band."""
    largest = sizes.agg(F.max("n_shingles")).first()[0] or 1
    plain = Bands(percent, {}, largest)
    band = F.lit(0)
    for low in plain.low[1:]:
        band += (F.col("n_shingles") >= int(low)).cast("int")
    counts = {r["band"]: r["count"] for r in sizes.filter("n_shingles > 0").groupBy(band.alias("band")).count().collect()}
    return Bands(percent, counts, largest)


def shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as row number and key sorted by row, and their number per row."""
    data, offsets = w.text_bytes(batch["text"])
    found = w.find_words(data, offsets, w.LOWER)
    key, place = w.windows(found.key, found.text, width)
    text = found.text[place]
    count = np.bincount(found.text, minlength=batch.num_rows)
    for row in np.flatnonzero((count > 0) & (count < width)):  # fewer words: their whole sequence is one n-gram
        first = np.searchsorted(found.text, row)
        whole = w.span_keys(found.key[first : first + count[row]] >> np.uint64(1), np.array([0]), np.array([count[row]]))
        key, text = np.append(key, whole), np.append(text, row)
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return text[new], key[new], np.bincount(text[new], minlength=batch.num_rows)


def _sum_at(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.uint64)
    np.add.at(out, place, values)
    return out


def describe(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Per text: its number of n-grams, a 128-bit key of the set, and the parity of its members per hash bucket."""
    text, key, size = shingles(batch, width)
    n = batch.num_rows
    length = np.maximum(LEAST_BITS, 1 << np.ceil(np.log2(2 * np.maximum(size, 1))).astype(np.int64))
    begin = np.append(0, np.cumsum(length))
    bits = np.zeros(begin[-1], np.uint8)
    np.add.at(bits, begin[text] + (key % length[text].astype(np.uint64)).astype(np.int64), 1)
    sketch = np.packbits(bits & 1).view(np.int64)
    columns = [batch["doc_id"], pa.array(size), *(pa.array(_sum_at(text, w.mix(key + np.uint64(k)), n).view(np.int64)) for k in (1, 2)),
               pa.ListArray.from_arrays(pa.array((begin // 64).astype(np.int32)), pa.array(sketch))]
    return pa.record_batch(columns, ["doc_id", "n_shingles", "key_a", "key_b", "sketch"])


def index_entries(batch: pa.RecordBatch, width: int, bands: Bands) -> pa.RecordBatch:
    """Index entries of each distinct set of a batch: entry, doc_id, the band, and how many of the set's entries there can be left out."""
    text, key, size = shingles(batch, width)
    whole = _sum_at(text, w.mix(key), batch.num_rows)
    _, first = np.unique(whole, return_index=True)  # copies within the batch share one document's entries
    chosen = np.zeros(batch.num_rows, bool)
    chosen[first] = size[first] > 0
    own = bands.of(np.maximum(size, 1))
    by_order, by_segment = np.zeros(batch.num_rows, bool), []
    for band in (own, own + 1):
        # A set meets larger partners in the next band only if it is large enough for its smallest.
        use = chosen & (band < len(bands.segments)) & (100 * size >= bands.percent * bands.low[np.minimum(band, len(bands.low) - 1)])
        band = np.minimum(band, len(bands.segments) - 1)
        by_order |= use & ~bands.leave_out[band]
        by_segment.append((band, use & bands.leave_out[band]))

    # Keys are sorted within each text. A similar set may be smaller and so have fewer entries in common; that many less are left out.
    smallest = -(-size * bands.percent // 100)
    rank = np.arange(len(key)) - (np.cumsum(size) - size)[text]
    at = by_order[text] & (rank <= 2 * lacking(size, bands.percent)[text])
    entries, rows, places = [key[at]], [text[at]], [lacking(smallest, bands.percent)[text[at]]]
    for band, use in by_segment:
        if not use.any():
            continue
        m = np.where(use, bands.segments[band], 0)
        begin = np.cumsum(m) - m
        at = use[text]
        segment = begin[text[at]] + ((key[at] >> np.uint64(16)) % m[text[at]].astype(np.uint64)).astype(np.int64)
        value = w.mix(key[at])
        sums = _sum_at(segment, value, int(m.sum()))
        row = np.repeat(np.arange(batch.num_rows), m)
        salt = w.mix((np.arange(len(row)) - begin[row]).astype(np.uint64) * np.uint64(1 << 16) + band[row].astype(np.uint64))
        entries += [w.mix(sums + salt), w.mix(sums[segment] - value + salt[segment])]
        rows += [row, text[at]]
        places += [band[row] * (1 << 24), band[text[at]] * (1 << 24)]
    doc = batch["doc_id"].take(pa.array(np.concatenate(rows)))
    return pa.record_batch([pa.array(np.concatenate(entries).view(np.int64)), doc, pa.array(np.concatenate(places).astype(np.int32))], ["entry", "doc_id", "place"])


def shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (entry, doc_id), those whose entry more than one document has.

    Only the last row is carried from batch to batch, and whether it was passed on.
    """
    names = ["entry", "doc_id", "place"]
    held, passed = np.zeros((0, 3), np.int64), False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, np.stack([batch[c].to_numpy().astype(np.int64) for c in names], axis=1)])
        same = rows[1:, 0] == rows[:-1, 0]
        starts = np.flatnonzero(np.append(True, ~same))
        group = np.cumsum(np.append(False, ~same))
        changes = same & (rows[1:, 1] != rows[:-1, 1])
        several = np.bincount(group[1:][changes], minlength=len(starts)) > 0
        several[0] |= passed
        out = several[group]
        if passed:
            out[0] = False
        passed, held = bool(several[-1]), rows[-1:]
        yield pa.record_batch([pa.array(rows[out, k]) for k in range(3)], names)


def _word_set(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return set(zip(*(words[k:] for k in range(width)), strict=False)) if len(words) >= width else {tuple(words)} if words else set()


def similar_pairs(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' n-gram sets, built anew from the words, reach the limit."""
    pairs = stored(pairs, "to-compare")
    compared = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stored(docs.join(stored(compared, "compared"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_set = None, set()
        for batch in w.parts(batches, "text_b"):
            keep = []
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, first_set = a, _word_set(text_a.as_py(), width)
                other = _word_set(text_b.as_py(), width)
                both = len(first_set & other)
                keep.append(100 * both >= percent * (len(first_set) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _named(frame: DataFrame, prefix: str) -> DataFrame:
    return frame.select([F.col(c).alias(f"{prefix}_{c}") for c in frame.columns])


def _may_link(percent: int) -> Column:
    """Whether sets x and y can reach the limit: they differ at least in as many members as their sketches in bits."""
    xor = lambda a, b: a.bitwiseXOR(b)
    # Lengths are powers of two; the halves of a longer sketch laid over each other give the shorter one.
    half = lambda c: F.zip_with(F.slice(c, 1, (F.size(c) / 2).cast("int")), F.slice(c, (F.size(c) / 2).cast("int") + 1, (F.size(c) / 2).cast("int")), xor)
    x, y = F.col("x_sketch"), F.col("y_sketch")
    apart = F.zip_with(F.when(F.size(x) > F.size(y), half(x)).otherwise(x), F.when(F.size(y) > F.size(x), half(y)).otherwise(y), xor)
    differ = F.aggregate(apart, F.lit(0), lambda total, bits: total + F.bit_count(bits))
    similar_size = F.least("x_n_shingles", "y_n_shingles") * 100 >= F.greatest("x_n_shingles", "y_n_shingles") * percent
    return similar_size & ((100 + percent) * differ <= (100 - percent) * (F.col("x_n_shingles") + F.col("y_n_shingles")))


def least_crowded(at: DataFrame) -> DataFrame:
    """Rows (entry, doc_id, place) without the most crowded entries of each document, as many as its place in a band allows.

    All documents order entries alike. So of the entries that a similar pair shares, the
    least crowded one has more above it than either document leaves out.
    """
    crowd = at.groupBy("entry").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    order = Window.partitionBy("doc_id", "place").orderBy(F.desc("crowd"), "entry")
    ranked = at.join(crowd, "entry").withColumn("above", F.row_number().over(order) - 1)
    return ranked.filter(F.col("above") >= F.col("place") % (1 << 24)).select("entry", "doc_id")


def link_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs`` (doc_id, text; other columns are ignored), its group of similar documents.

    Words are compared with A-Z in lower case. Two documents are linked when the
    Jaccard similarity of their sets of ``width`` words in a row is at least
    ``percent`` percent; a shorter text is one such run. Null and empty texts are
    linked with nothing, and a row without an id stands alone with a null group.
    Rows that repeat an id are one document. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that can be reached by links. ``percent`` is 50 or more.
    """
    if percent < 50:
        raise ValueError("the limit must be 50 percent or more")
    narrow = docs.select("doc_id", "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (describe(b, width) for b in w.parts(batches))

    sets = stored(narrow.mapInArrow(described, "doc_id long, n_shingles long, key_a long, key_b long, sketch array<long>"), "sets")
    bands = band_numbers(percent, sets)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (index_entries(b, width, bands) for b in w.parts(batches))

    # Equal sets become one class; only its first document is compared.
    named = sets.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "key_a", "key_b"]
    classes = named.groupBy(*same).agg(F.min("doc_id").alias("class"))
    member = stored(named.join(classes, same).select("doc_id", "class", "n_shingles", "sketch"), "classes")
    of_class = member.select("doc_id", "class").distinct()
    facts = member.filter("doc_id = class").select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    shared = stored(
        narrow.filter("doc_id is not null").mapInArrow(indexed, "entry long, doc_id long, place int")
        .repartition("entry").sortWithinPartitions("entry", "doc_id")
        .mapInArrow(shared_entries, "entry long, doc_id long, place long"),
        "entries",
    )
    at = shared.join(of_class, "doc_id").select("entry", F.col("class").alias("doc_id"), "place").distinct()
    at = stored(least_crowded(at), "members")

    first = at.groupBy("entry").agg(F.min("doc_id").alias("a"))
    pairs = at.join(first, "entry").filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    near = (
        pairs.join(_named(facts, "x"), F.col("a") == F.col("x_doc_id")).join(_named(facts, "y"), F.col("b") == F.col("y_doc_id"))
        .filter(_may_link(percent)).select("a", "b")
    )
    linked = stored(similar_pairs(near, narrow, width, percent), "linked")

    # Documents of an entry that link with its first one, or by other links, have joined already and need no comparison.
    joined = components(linked).select(F.col("node").alias("doc_id"), F.col("component").alias("joined"))
    at = stored(at.join(joined, "doc_id", "left").select("entry", "doc_id", F.coalesce("joined", "doc_id").alias("joined")), "joined")
    # Copies of a long passage share many entries; of those with the same documents one is enough.
    sums = [F.sum(F.xxhash64("doc_id", F.lit(k)).cast("decimal(20,0)")).alias(f"sum_{k}") for k in (1, 2)]
    parts = at.groupBy("entry", "joined").agg(F.count("*").alias("n"), *sums)
    undecided = (
        parts.groupBy("entry").agg(F.sum("sum_1").alias("sum_1"), F.sum("sum_2").alias("sum_2"), F.count("*").alias("groups"), F.max_by("joined", F.struct("n", "joined")).alias("most"))
        .filter("groups > 1").groupBy("sum_1", "sum_2").agg(F.min(F.struct("entry", "most")).alias("one")).select("one.*")
    )
    rest = stored(at.join(undecided, "entry").join(facts, "doc_id"), "undecided")
    # Most documents of an entry may have joined already; only the others are held against all.
    x, y = _named(rest.filter("joined <> most"), "x"), _named(rest, "y")
    new_pair = F.expr("x_entry = y_entry and x_joined <> y_joined and (y_joined = y_most or x_joined < y_joined)")
    more = x.join(y, new_pair & _may_link(percent)).select(F.least("x_doc_id", "y_doc_id").alias("a"), F.greatest("x_doc_id", "y_doc_id").alias("b"))
    links = linked.union(similar_pairs(more.distinct(), narrow, width, percent)).union(
        of_class.filter("doc_id <> class").select("class", "doc_id")
    )
    groups = components(links).withColumnRenamed("node", "doc_id")
    return sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest doc_id; all columns stay as they are.

    Rows without an id, or with one that other rows have too, are told apart by their text
    and stay only where no other row of their group does. Such rows with equal id and text
    share one decision.
    """
    key, again = free_name(docs, "own_id"), free_name(docs, "repeated_id")
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias(again))
    repeated = stored(repeated, "repeated-ids")
    # Above all usual ids.
    by_text = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))
    own = F.when(F.col("doc_id").isNull() | F.col(again).isNotNull(), by_text).otherwise(F.col("doc_id"))
    marked = docs.join(repeated, docs["doc_id"] == repeated[again], "left").withColumn(key, own).drop(again)
    groups = link_similar(marked.select(F.col(key).alias("doc_id"), "text"), width, percent)
    gone = groups.filter("component_id <> doc_id").select(F.col("doc_id").alias("_gone_id")).distinct()
    return marked.join(gone, marked[key] == gone["_gone_id"], "left_anti").drop(key)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return link_similar(documents(spark, data_dir), width=3, percent=90)
