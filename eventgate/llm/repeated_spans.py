"""Removal of passages that stand elsewhere in the corpus, found with suffix arrays.

Documents are packed into shards of about a megabyte. Each shard's suffixes are
sorted by Larsson and Sadakane's doubling, and Kasai's rule gives the common prefix
of neighbours in that order: this finds every string that repeats within the shard.

Shards are merged without comparing them pair by pair. The starts of a shard's
strings fall into runs that share the same smallest 64-byte piece, so equal strings
always lie in runs with the same piece. Shards exchange the keys of each run and its
piece, for about 1.5% of all positions. Where runs with the same piece differ, as at
the ends of a copied passage, they are cut into blocks, and those into single
strings, which are exchanged likewise. A shard finds its own keys among those that
others share by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import words as w
from eventgate.llm.tables import documents, stored

LENGTH = 200
PIECE = 64
SHARD_BYTES = 1 << 20
# Runs whose pieces are looked for together; a text of one repeated character has a run for every byte.
SLICE = 1 << 13
WIDTHS = (16, 1)  # string starts in a block, from coarse to single
DIGITS = 7  # symbols of nine bits in one key
SHARDS = "shard long, doc_ids array<long>, offsets array<long>, data binary, inside binary, runs array<struct<piece: long, run: long>>"
RESULT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes plus one, with a 0 after each text, and the place of every byte among them."""
    place = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    row = np.zeros(len(data) + len(offsets) - 1, np.int16)
    row[place] = data.astype(np.int16) + 1
    return row, place


def packed(row: np.ndarray) -> np.ndarray:
    """For every place the next seven symbols as one number; nothing after a 0 counts."""
    padded = np.append(row, np.zeros(DIGITS, np.int16))
    key, open_ = np.zeros(len(row), np.int64), np.ones(len(row), bool)
    for k in range(DIGITS):
        symbol = padded[k : k + len(row)]
        open_ &= symbol > 0
        key = (key << 9) | np.where(open_, symbol, 0)
    return key


def suffix_array(key: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and marks for those that may share ``least`` symbols with a neighbour.

    The 0 that ends a text differs from every other; earlier ones are smaller.
    """
    order = np.argsort(key)
    ranked = key[order]
    ends = np.flatnonzero(ranked & 511 == 0)
    order[ends] = order[ends][np.lexsort((order[ends], ranked[ends]))]
    close = np.full(len(key), least <= DIGITS)
    fresh = np.ones(len(key), bool)  # whether a place in the order begins a group of suffixes still equal
    fresh[1:] = (ranked[1:] != ranked[:-1]) | (ranked[1:] & 511 == 0)
    rank = np.empty(len(key), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
    depth = DIGITS
    open_ = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(open_):
        at = order[open_]
        if depth <= least < 2 * depth:
            close[at] = True
        group, then = rank[at], rank[at + depth]
        turn = np.argsort(group * len(key) + then)
        at, group, then = at[turn], group[turn], then[turn]
        order[open_] = at
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (then[1:] != then[:-1])
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
        depth *= 2
    return order, close


def _common(row: np.ndarray, key: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at each two places."""
    limits = np.int64(1) << np.arange(0, 63, 9)
    length = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for _ in range(20):
        x, y = key[a[left] + length[left]], key[b[left] + length[left]]
        same = DIGITS - np.searchsorted(limits, x ^ y, side="right")
        ends = (same == DIGITS) & (x & 511 == 0)
        if ends.any():  # both texts end here, so only the symbols before the 0 are common
            same[ends] = DIGITS - np.sum([(x[ends] >> (9 * k)) & 511 == 0 for k in range(DIGITS)], axis=0)
        length[left] += same
        left = left[same == DIGITS]
        if not len(left):
            return length
    for k in left:
        size = 256
        while True:
            i, j = a[k] + length[k], b[k] + length[k]
            x, y = row[i : i + size], row[j : j + size]
            n = min(len(x), len(y))
            differs = (x[:n] != y[:n]) | (x[:n] == 0)
            if differs.any():
                length[k] += int(differs.argmax())
                break
            length[k] += n
            size *= 2
    return length


def common_prefixes(row: np.ndarray, key: np.ndarray, order: np.ndarray, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the place before it in the order, and the length of their common prefix (less where not ``close``).

    By Kasai's rule a length is at least that of the place to the left, less one. It
    is exactly that where both suffixes follow the same symbol, so only the others
    are compared.
    """
    before = np.empty(len(row), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    here = np.arange(len(row))
    follows = (here > 0) & (before > 0)
    follows &= (row[here - 1] == row[before - 1]) & (row[here - 1] > 0)
    compared = np.flatnonzero(~follows)
    length = np.zeros(len(row), np.int64)
    some = compared[close[compared] & (before[compared] >= 0)]
    length[some] = _common(row, key, some, before[some])
    last = np.maximum.accumulate(np.where(follows, 0, here))
    return before, length[last] - (here - last)


def repeats_inside(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the bytes at which a string of LENGTH bytes starts that also starts elsewhere in the shard."""
    if len(data) <= LENGTH:
        return np.zeros(len(data), bool)
    row, place = symbols(data, offsets)
    key = packed(row)
    before, length = common_prefixes(row, key, *suffix_array(key, LENGTH))
    long = np.flatnonzero(length >= LENGTH)
    marks = np.zeros(len(row), bool)
    marks[long] = marks[before[long]] = True
    return marks[place]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same smallest piece: first start, the start after the last, piece key and run key."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(data) - PIECE + 1)
    pieces = w.span_keys(data, at, at + PIECE)
    smallest = _smallest(pieces, LENGTH - PIECE + 1)
    fits = np.zeros(len(data) + 1, np.int64)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= LENGTH:
            fits[a] += 1
            fits[b - LENGTH + 1] -= 1
    fits = np.cumsum(fits)[: len(smallest)] > 0
    edge = np.ones(len(smallest), bool)
    edge[1:] = (smallest[1:] != smallest[:-1]) | (fits[1:] != fits[:-1]) | (pieces[: len(smallest) - 1] == smallest[:-1])
    edge[offsets[:-1][offsets[:-1] < len(edge)]] = True
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(smallest))
    first, last = first[fits[first]], last[fits[first]]
    return first, last, w.mix(smallest[first]).view(np.int64), w.span_keys(data, first, last + LENGTH - 1).view(np.int64)


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places from each first up to its last, without the last."""
    size = last - first
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def piece_places(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where the smallest piece of each run begins, given the start after the run's last."""
    out = np.empty(len(last), np.int64)
    for k in range(0, len(last), SLICE):
        begin = last[k : k + SLICE] - 1
        at = (begin[:, None] + np.arange(LENGTH - PIECE + 1)).ravel()
        out[k : k + SLICE] = begin + w.span_keys(data, at, at + PIECE).reshape(len(begin), LENGTH - PIECE + 1).argmin(1)
    return out


def blocks(data: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut spans of string starts into blocks, at multiples of ``width`` before their piece.

    Returns the piece's place, first start, start after the last, the key of what all
    strings of a whole block have in common, and the key of all bytes they cover.
    """
    low, high = (place - last + 1) // width, (place - first) // width + 1
    of, number = np.repeat(np.arange(len(place)), high - low), _spread(low, high)
    place = place[of]
    end = place - width * number + 1
    first, last = np.maximum(first[of], end - width), np.minimum(last[of], end)
    common = w.span_keys(data, end - 1, end - width + LENGTH).view(np.int64)
    if width == 1:  # a single string is what it has in common, so its second key says nothing more
        return place, first, last, common, np.zeros(len(common), np.int64)
    return place, first, last, common, w.span_keys(data, first, last + LENGTH - 1).view(np.int64)


def _found(keys: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which keys are among the shared ones, by binary search."""
    if not len(shared):
        return np.zeros(len(keys), bool)
    shared = np.sort(shared)
    return shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] == keys


def _distinct(piece: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of keys once."""
    order = np.lexsort((run, piece))
    piece, run = piece[order], run[order]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (run[1:] != run[:-1])
    return piece[new], run[new]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for part in w.parts(batches, size=SHARD_BYTES):
        data, offsets = w.text_bytes(part["text"])
        _, _, piece, run = runs(data, offsets)
        piece, run = _distinct(piece, run)
        pairs = pa.StructArray.from_arrays([pa.array(piece), pa.array(run)], ["piece", "run"])
        inside = np.packbits(repeats_inside(data, offsets)).tobytes()
        columns = [pa.array([number]), w.one_list(part["doc_id"]), w.one_list(pa.array(offsets)), pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()),
                   pa.array([inside], pa.binary()), w.one_list(pairs)]
        number += 1
        yield pa.record_batch(columns, ["shard", "doc_ids", "offsets", "data", "inside", "runs"])


def _opened(batch: pa.RecordBatch, k: int, exchanges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's bytes, offsets and marked string starts, and the keys of the blocks to exchange next."""
    offsets = w.numbers(batch["offsets"], k)
    data = np.frombuffer(pa.decompress(batch["data"][k].as_buffer(), int(offsets[-1]), "zstd"), np.uint8)
    marks = np.unpackbits(np.frombuffer(batch["inside"][k].as_buffer(), np.uint8), count=len(data)).astype(bool)
    alike, unlike = w.numbers(batch["alike"], k), w.numbers(batch["unlike"], k)
    first, last, piece, run = runs(data, offsets)
    for turn in range(exchanges):
        whole, part = _found(piece, alike), _found(piece, unlike)
        marks[_spread(first[whole], last[whole])] = True
        if turn < len(WIDTHS):
            place = place[part] if turn else piece_places(data, last[part])
            place, first, last, piece, run = blocks(data, place, first[part], last[part], WIDTHS[turn])
    return data, offsets, marks, piece, run


def _finer(batches: Iterator[pa.RecordBatch], exchanges: int) -> Iterator[pa.RecordBatch]:
    """The keys of every shard's blocks after the exchanges so far."""
    for batch in batches:
        for k in range(batch.num_rows):
            _, _, _, piece, run = _opened(batch, k, exchanges)
            piece, run = _distinct(piece, run)
            yield pa.record_batch([pa.array(np.full(len(piece), batch["shard"][k].as_py(), np.int64)), pa.array(piece), pa.array(run)], ["shard", "piece", "run"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            data, offsets, marks, _, _ = _opened(batch, k, len(WIDTHS) + 1)
            ids = batch["doc_ids"][k].as_py()
            change = np.zeros(len(data) + 1, np.int64)
            starts = np.flatnonzero(marks)
            change[starts] += 1
            change[starts + LENGTH] -= 1
            gone = np.cumsum(change)[:-1] > 0
            rows = []
            for doc_id, a, b in zip(ids, offsets[:-1], offsets[1:], strict=True):
                out = gone[a:b]
                edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2).tolist()
                rows.append((doc_id, int(b - a), int(out.sum()), [{"start": x, "end": y} for x, y in edges], data[a:b][~out].tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [SPANS, pa.binary()], strict=True)],
                                  ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def shared_pieces(each: DataFrame) -> DataFrame:
    """The pieces of ``each`` (shard, piece, run: distinct) that other shards have too, and whether all their runs are alike."""
    shared = (
        each.groupBy("piece")
        .agg(*[of(c).alias(f"{of.__name__}_{c}") for c in ("shard", "run") for of in (F.min, F.max)])
        .filter("min_shard < max_shard")
        .select("piece", (F.col("min_run") == F.col("max_run")).alias("same"))
    )
    return each.select("shard", "piece").join(shared, "piece")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text; other columns are ignored) that a repeated string covers.

    A string repeats when its LENGTH bytes of UTF-8 also start anywhere else, in the
    same text or another; strings never cross texts, and all are judged on the texts
    as given. Each row is a text of its own, also where ids repeat; a null text counts as
    empty. Returns doc_id, n_bytes, n_removed, spans (start and end of each run of
    removed bytes) and kept, the bytes left: a cut may fall inside a character, so
    they need not be valid UTF-8.
    """
    shards = stored(docs.select("doc_id", "text").mapInArrow(_shards, SHARDS), "shards")
    texts = shards.drop("runs")
    piece = lambda same: F.collect_set(F.when(F.col("same") == same, F.col("piece")))
    known = stored(shared_pieces(shards.select("shard", F.explode("runs").alias("at")).select("shard", "at.piece", "at.run")), "shared")
    for exchanges in range(1, len(WIDTHS) + 2):
        opened = texts.join(known.groupBy("shard").agg(piece(True).alias("alike"), piece(False).alias("unlike")), "shard", "left")
        if exchanges > len(WIDTHS):
            return opened.mapInArrow(_cut, RESULT)
        finer = stored(opened.mapInArrow(lambda batches, done=exchanges: _finer(batches, done), "shard long, piece long, run long"), "finer")
        known = known.union(stored(shared_pieces(finer), "shared"))


def digests(removed: DataFrame) -> DataFrame:
    """The rows of :func:`remove_repeats` with the number of spans and the SHA-256 of the bytes left in place of both."""
    return removed.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it once repeated passages are removed."""
    return digests(remove_repeats(documents(spark, data_dir)))
