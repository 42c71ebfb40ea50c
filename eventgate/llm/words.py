"""Words of many texts at once: column-wise helpers over the bytes of an Arrow text column.

A word is a run of bytes other than space and U+0009 to U+000D. Keys are 64-bit
hashes of a span's bytes, taken from one running sum over the whole buffer, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PART_BYTES = 2 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def parts(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null as empty) and the offsets at which each begins, and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys; one-to-one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, INVERSE)):
            row = np.full(max(n, PART_BYTES), base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    return [p[:n] for p in _powers]


def span_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A key for each span of ``values``; equal spans have equal keys wherever they stand."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a run of texts: the text each is in, its byte span and its key."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = AS_IS) -> Words:
    """All words of the texts; keys are taken after mapping each byte through ``letters``."""
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(text, start, end, span_keys(letters[data], start, end))


def windows(keys: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each run of ``width`` keys within one text, and the place where it begins."""
    if len(keys) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :])
    key = np.zeros(len(place), np.uint64)
    for k in range(width):
        key = mix(key + keys[place + k])
    return key, place


def one_list(values: pa.Array) -> pa.ListArray:
    """A column with one row, which holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def numbers(column: pa.Array, row: int) -> np.ndarray:
    """The numbers in one row of a list column; none for null."""
    return column[row].values.to_numpy(zero_copy_only=False) if column[row].is_valid else np.zeros(0, np.int64)
