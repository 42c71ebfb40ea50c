"""Byte-pair encoding and decoding with an index from each symbol pair to its positions.

The new words of a batch are laid out in one row of symbols. An index maps each
adjacent pair to all its positions; the pairs' ranks are applied in ascending
order, and each merge updates the lists of the pairs beside it. Encoded words are
remembered, so a frequent word is merged once per Python worker. Decoding looks the
ids up in the vocabulary alone and needs nothing that the encoder knew.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from eventgate.llm.tables import documents

VOCABULARY = "word_bpe_49k.json"
REMEMBERED_WORDS = 400_000
CONTROLS = re.compile("[\x1c-\x1f]")
ENCODED = "doc_id long, n_tokens long, ids array<int>"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 for itself, the rest from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


BYTES = byte_letters()


def merge_all(words: list[list[str]], ranks: dict[tuple[str, str], int]) -> list[list[str]]:
    """Each word's symbols after all merges, applied over all words together in order of rank."""
    symbols: list[str | None] = [None]  # None stands between words and where a symbol was merged away
    for word in words:
        symbols += word
        symbols.append(None)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    rank_of, places = ranks.get, {}
    for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
        if (rank := rank_of(pair)) is not None:
            places.setdefault(rank, []).append(i)
    active = list(places)
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        for i in sorted(places.pop(rank)):
            left, j = symbols[i], after[i]
            if left is None or rank_of((left, symbols[j])) != rank:
                continue  # an earlier merge took one of the two
            symbols[i] = merged = left + symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            for place, pair in ((i, (merged, symbols[k])), (h, (symbols[h], merged))):
                if (new := rank_of(pair)) is not None:
                    if new not in places:
                        places[new] = []
                        heapq.heappush(active, new)
                    places[new].append(place)
    rows, i = [], 1
    for word in words:
        rows.append([s for s in symbols[i : i + len(word)] if s is not None])
        i += len(word) + 1
    return rows


class PairBpe:
    """Encodes and decodes texts with the vocabulary, merges and text rules of a tokenizer file."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        text_rules = Tokenizer.from_str(definition)
        self.normal, self.split = text_rules.normalizer.normalize_str, text_rules.pre_tokenizer.pre_tokenize_str
        self.special_words = {f" {t}": array("i", [i]).tobytes() for t, i in self.special.items()}
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.parts: dict[str, bytes] = {}
        token_of = {i: t for t, i in (self.ids | self.special).items()}
        every = range(max(token_of) + 1)
        self.tokens = pa.array([token_of.get(i) for i in every], pa.string())
        self.decimals = pa.array(map(str, every), pa.string())
        self.spelled = pa.array([self._spell(token_of[i]) if i in token_of else None for i in every], pa.binary())

    def _spell(self, token: str) -> bytes:
        """The bytes a token stands for, with a space after the end of a word."""
        if token in self.special:
            return token.encode() + b" "
        letters = token.removesuffix(self.suffix)
        return b"".join(bytes([BYTES[c]]) if c in BYTES else c.encode() for c in letters) + b" " * (letters != token)

    def pieces(self, text: str) -> list[str]:
        """The text's words between spaces, normalised; special tokens with a space before, which no word has."""
        if not self.cut.search(text):
            return self.words(text)
        return [w for part in self.cut.split(text) for w in ([" " + part] if part in self.special else self.words(part))]

    def words(self, text: str) -> list[str]:
        """The normalised text cut at its spaces. Latin-1 text is composed already, so lower case is all it needs."""
        if CONTROLS.search(text):  # these count as white space in str.split only
            return self.normal(text).split(" ")
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.normal(text).split(" ")
        return text.lower().split()

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not remembered yet, all their new parts in one pass over the pairs."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.parts.clear()
        known, parts, ids = self.known, self.parts, self.ids
        new = {w: [p for p, _ in self.split(w)] for w in words if w not in known and w[:1] != " "}
        fresh = list({p for row in new.values() for p in row if p not in parts})
        for part, tokens in zip(fresh, merge_all([[*p[:-1], p[-1] + self.suffix] for p in fresh], self.ranks), strict=True):
            parts[part] = array("i", [ids[t] for t in tokens]).tobytes()
        for word, row in new.items():
            known[word] = b"".join([parts[p] for p in row])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        rows = [self.pieces(t) for t in texts]
        self.learn({w for row in rows for w in row})
        self.known.update(self.special_words)
        known = self.known
        found = [b"".join([known[w] for w in row]) for row in rows]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, as normalised for encoding, with one space between its parts."""
        return [t.decode(errors="replace").removesuffix(" ") for t in joined(ids, self.spelled, b"").to_pylist()]


def joined(ids: pa.ListArray, names: pa.Array, between: str | bytes) -> pa.Array:
    """For each list of ids, their ``names`` in one string; a null list counts as empty."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
    found = names.take(ids.flatten())
    if found.null_count:
        raise ValueError("an id is not in the vocabulary")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), between)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield batch.slice(start, 500)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text; other columns are ignored).

    ``definition`` is the JSON text of a tokenizer file. A null text counts as empty
    and has no tokens. Returns, for each row, doc_id, n_tokens and ids, the token ids in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for part in _slices(batches):
            ids = coder.encode([t or "" for t in part["text"].to_pylist()])
            yield pa.record_batch([part["doc_id"], pc.list_value_length(ids).cast(pa.int64()), ids], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The text (doc_id, text) of each row of ``encoded`` (doc_id, ids; other columns are ignored).

    The text is the normalised one that was encoded: in lower case, with one space
    between words and marks.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for part in _slices(batches):
            yield pa.record_batch([part["doc_id"], pa.array(coder.decode(part["ids"]), pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def digests(encoded: DataFrame, definition: str) -> DataFrame:
    """Digests of each row of ``encoded`` (doc_id, n_tokens, ids), to compare encodings without moving them.

    Returns doc_id, n_tokens and the SHA-256 of the ids (decimal) and of the tokens
    they stand for in the vocabulary, each with one space between.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for part in _slices(batches):
            both = [[hashlib.sha256(t.as_buffer()).hexdigest() for t in joined(part["ids"], names, " ")] for names in (coder.decimals, coder.tokens)]
            yield pa.record_batch([part["doc_id"], part["n_tokens"], *map(pa.array, both)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, DIGESTS)


_coders: dict[int, PairBpe] = {}


def _coder(definition: str) -> PairBpe:
    """The worker's coder for this definition, kept between tasks with the words it remembers."""
    key = hash(definition)
    if key not in _coders:
        _coders.clear()
        _coders[key] = PairBpe(definition)
    return _coders[key]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file's text, read where the job starts; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    definition = read_vocabulary()
    return digests(encode_documents(documents(spark, data_dir), definition), definition)
