"""A hierarchical Pitman-Yor language model that scores whole documents.

Each context is a restaurant whose customers are the words seen after it and whose
tables are customers of its parent: the whole word before, then no context, then equal
chances. Given the totals of the restaurants, pairs of words do not depend on each
other. A Gibbs sweep therefore seats the customers of every pair anew in parallel,
under the totals of the sweep before, and sums the tables. Once the totals are settled,
the probabilities of further sweeps are averaged.

Texts are packed into shards, which stay where they are. A shard sends the keys of its
pairs and words, with their numbers, to the buckets that the keys fall into. A bucket
adds up what all shards sent and answers each in the order in which it asked, so that
answers need no keys. No table of contexts or words is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import words as w
from eventgate.llm.tables import documents, stored

SHARD_BYTES = 8 << 20
END = np.uint64(1)
DISCOUNT = 0.75
STRENGTH = 1.0
BURN_IN = 2
SAMPLES = 3
# Customers seated at once, as a share of the weight of all seats.
GROUP = 0.5
# Pairs seated at once, which bounds the working memory.
SLICE = 1 << 17
SHARDS = "shard long, doc_ids array<long>, lengths array<long>, learns array<boolean>, words binary, sequence binary"
ASKS = "bucket long, shard long, data array<binary>"
ANSWERS = "shard long, kind string, bucket long, data array<binary>, customers long, tables long, known long, types long"
RESULT = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word in lower case, and of the end of every text, and their number in each text."""
    found = w.find_words(data, offsets, w.LOWER)
    lengths = np.bincount(found.text, minlength=len(offsets) - 1)
    return np.insert(found.key, np.cumsum(lengths), END), lengths + 1


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: bytes of the same weight stand together."""
    planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Rising keys, as the steps between them."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)).view(np.int64))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed into shards: the distinct words of each and its tokens as places among them."""
    number = TaskContext.get().partitionId() << 32
    for part in w.parts(batches, size=SHARD_BYTES):
        key, lengths = tokens(*w.text_bytes(part["text"]))
        words, sequence = np.unique(key, return_inverse=True)
        learns = pa.compute.invert(part["held_out"])
        columns = [pa.array([number]), w.one_list(part["doc_id"]), w.one_list(pa.array(lengths)), w.one_list(learns), pa.array([_pack_keys(words)], pa.binary()), pa.array([pack(sequence)], pa.binary())]
        number += 1
        yield pa.record_batch(columns, ["shard", "doc_ids", "lengths", "learns", "words", "sequence"])


class Shard:
    """The words of a shard, its tokens, and its distinct pairs of a context and a word, by rising key."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        first = lambda name: row[name][0]
        self.number, self.doc_ids = first("shard").as_py(), first("doc_ids").values
        self.lengths = first("lengths").values.to_numpy()
        self.words, self.sequence = _unpack_keys(first("words").as_py()), unpack(first("sequence").as_py())
        learns = np.repeat(first("learns").values.to_numpy(zero_copy_only=False).astype(bool), self.lengths)
        before = np.append(np.searchsorted(self.words, END), self.sequence[:-1])  # a text begins after the end of another
        key = w.mix(self.words)[self.sequence] + w.mix(self.words + np.uint64(1))[before] * np.uint64(w.BASE)
        self.pairs, at, self.pair = np.unique(w.mix(key), return_index=True, return_inverse=True)
        self.context, self.word = before[at], self.sequence[at]
        self.n_pairs = np.bincount(self.pair[learns], minlength=len(at))
        self.n_words = np.bincount(self.sequence[learns], minlength=len(self.words))

    def asks(self, keys: np.ndarray, buckets: int, names: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        """A row for each bucket that some of the rising ``keys`` fall into, with their names and values."""
        edges = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))
        some = np.flatnonzero(np.diff(edges))
        data = [[_pack_keys(names[a:b]), *(pack(v[a:b]) for v in values)] for a, b in zip(edges[some], edges[some + 1], strict=True)]
        return pa.record_batch([pa.array(some), pa.array(np.full(len(some), self.number)), pa.array(data, pa.list_(pa.binary()))], ["bucket", "shard", "data"])


def _draw(seeds: np.ndarray) -> np.ndarray:
    """The next random number between 0 and 1 for each seed, which moves on."""
    seeds += np.uint64(w.BASE)
    return ((w.mix(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _binomial(trials: np.ndarray, chance: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Draws from binomial distributions: small means by inversion, others from a normal distribution with the same mean and variance."""
    rare = np.minimum(chance, 1 - chance)
    mean, draw = trials * rare, _draw(seeds)
    out = np.zeros(len(trials), np.int64)
    many = np.flatnonzero(mean >= 8)
    own, middle = seeds[many], mean[many]
    normal = np.sqrt(-2 * np.log(_draw(own))) * np.cos(2 * np.pi * _draw(own))
    seeds[many] = own
    spread = np.sqrt(middle * (1 - rare[many]) - 1 / 6)  # rounding up or down at random adds a sixth
    out[many] = np.clip(np.floor(middle + spread * normal + draw[many]), 0, trials[many])
    left = np.flatnonzero(mean < 8)
    most, odds = trials[left], (rare / (1 - rare))[left]
    term, draw, k = np.exp(most * np.log1p(-rare[left])), draw[left], 0
    while len(left):
        draw = draw - term
        more = np.flatnonzero((draw >= 0) & (most > k))
        left, most, odds, term, draw = left[more], most[more], odds[more], term[more], draw[more]
        term *= odds * (most - k) / (k + 1)
        k += 1
        out[left] = k
    return np.where(chance > 0.5, trials - out, out)


def _mean_chance(group: np.ndarray, new: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The mean chance of a new table while a group is seated and ``weight``, that of all seats, grows.

    It grows by one for each customer, less the discount for each new table, so the number
    of tables t solves (weight - DISCOUNT * new) * (exp(t / new) - 1) + DISCOUNT * t = group.
    """
    weight = weight - (1 - DISCOUNT * new / weight) / 2  # a customer counts from half a seat before to half a seat after
    rest, t = weight - DISCOUNT * new, group / (weight + group / 2)  # t is in units of new
    for _ in range(2):
        t -= (rest * np.expm1(t) + DISCOUNT * new * t - group) / (rest * np.exp(t) + DISCOUNT * new)
    return np.minimum(t * new / group, 1 - 1e-9)


def seat(customers: np.ndarray, new: np.ndarray, rng: np.random.Generator | np.ndarray) -> np.ndarray:
    """Tables taken by each number of customers when a new table has weight ``new`` against the seats taken.

    Customers come in groups that grow with the weight of all seats, so that the work
    grows with the logarithm of their number. A group's tables are drawn at once, from the
    mean chance of its customers; the first groups are single customers. ``rng`` may be a
    seed for each number of customers, so that equal seeds give equal tables wherever
    they are drawn.
    """
    seeds = rng if isinstance(rng, np.ndarray) else rng.integers(0, 1 << 63, len(customers)).astype(np.uint64)
    tables = np.minimum(customers, 1)
    two = np.flatnonzero(customers == 2)  # most pairs; their second customer needs one draw
    tables[two] += _draw(seeds[two]) * (new[two] + 1 - DISCOUNT) < new[two]
    left = np.flatnonzero(customers > 2)
    seated = np.ones(len(left), np.int64)
    while len(left):
        own, weight = seeds[left], new[left] + seated - DISCOUNT * tables[left]
        group = np.clip((weight * GROUP).astype(np.int64), 1, customers[left] - seated)
        mean = new[left] / weight
        some = np.flatnonzero(group > 1)
        mean[some] = _mean_chance(group[some], new[left[some]], weight[some])
        tables[left] += _binomial(group, mean, own)
        seeds[left] = own
        seated += group
        more = seated < customers[left]
        left, seated = left[more], seated[more]
    return tables


def chance(n: np.ndarray, tables: np.ndarray, customers: np.ndarray, all_tables: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The probability of words with ``n`` customers at ``tables``, given their restaurants' totals and their probability in the parent."""
    return (n - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * above) / (STRENGTH + customers)


def _fold(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, list[np.ndarray], Callable]:
    """What shards sent to a bucket: first place and number of each distinct name, summed values, and a way to give each shard its part."""
    table = table.sort_by("shard")
    data = table["data"].to_pylist()
    names = [_unpack_keys(d[0]) for d in data]
    _, first, which = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    sums = [np.bincount(which, np.concatenate([unpack(d[k]) for d in data]), len(first)).astype(np.int64) for k in range(1, len(data[0]))]
    ends = np.cumsum([len(n) for n in names])[:-1]
    return table, first, which, sums, lambda values: np.split(values, ends)


def _answers(table: pa.Table, kind: str, data: list[list[bytes]], totals: tuple[int, ...] = (0, 0, 0, 0)) -> pa.Table:
    """The answers of a bucket; its totals stand in the first row."""
    n = len(data)
    columns = [table["shard"], pa.array([kind] * n), table["bucket"], pa.array(data, pa.list_(pa.binary())), *(pa.array([int(t)] + [0] * (n - 1)) for t in totals)]
    return pa.table(columns, ["shard", "kind", "bucket", "data", "customers", "tables", "known", "types"])


def _count_pairs(table: pa.Table) -> pa.Table:
    """For each pair of each shard twice its number in all training texts, plus one in the first shard that has it."""
    table, first, which, (n,), parts = _fold(table)
    answer = 2 * n[which]
    answer[first] += 1
    return _answers(table, "pairs", [[pack(a)] for a in parts(answer)])


def _count_words(turn: int, new: float) -> Callable:
    """For each word of each shard its place in the bucket, its number, its tables as a context, and its customers and tables without context."""

    def count(table):
        table, first, which, (n, as_context, customers), parts = _fold(table)
        seeds = w.mix(np.arange(len(n), dtype=np.uint64) + np.uint64((table["bucket"][0].as_py() << 32) + (turn << 56)))
        tables = seat(customers, np.full(len(n), new), seeds) if turn else np.minimum(customers, 1)
        answers = zip(*(parts(v[which]) for v in (np.arange(len(n)), n, as_context, customers, tables)), strict=True)
        data = [[_pack_keys(place.view(np.uint64)), *map(pack, rest)] for place, *rest in answers]
        return _answers(table, "words", data, (customers.sum(), tables.sum(), n.sum(), (n > 0).sum()))

    return count


def _answered(answers: pa.Table, kind: str) -> list[np.ndarray]:
    """A shard's answers of one kind, in the order of its keys."""
    rows = answers.filter(pa.compute.equal(answers["kind"], kind)).sort_by("bucket")["data"].to_pylist()
    return [np.concatenate([unpack(r[k]) for r in rows]) for k in range(len(rows[0]))] if rows else []


class Seats:
    """A shard with the answers to it; ``totals`` are the customers and tables without context, and the number of distinct words."""

    def __init__(self, row: pa.Table, answers: pa.Table, totals: tuple[int, int, int] | None):
        self.shard = Shard(row)
        (count,) = _answered(answers, "pairs")
        self.n, self.first = count >> 1, (count & 1).astype(bool)
        if totals:
            rows = answers.filter(pa.compute.equal(answers["kind"], "words")).sort_by("bucket")["data"].to_pylist()
            self.places = np.concatenate([_unpack_keys(r[0]) for r in rows])
            _, self.n_words, self.as_context, customers, tables = _answered(answers, "words")
            self.above = chance(customers, tables, totals[0], totals[1], 1 / (totals[2] + 1))

    def tables(self, some: np.ndarray, turn: int) -> np.ndarray:
        """The tables of some pairs in one sweep; the draws depend on the pair alone."""
        out = [np.zeros(0, np.int64)]
        for k in range(0, len(some), SLICE):
            part = some[k : k + SLICE]
            new = (STRENGTH + DISCOUNT * self.as_context[self.shard.context[part]]) * self.above[self.shard.word[part]]
            out.append(seat(self.n[part], new, self.shard.pairs[part] + np.uint64(turn << 56)))
        return np.concatenate(out)


def _sweep(row: pa.Table, answers: pa.Table, turn: int, buckets: int, totals: tuple[int, int, int] | None) -> pa.Table:
    """The tables of the pairs that a shard is the first to have, summed by context and by word."""
    seats = Seats(row, answers, totals)
    shard, some = seats.shard, np.flatnonzero(seats.first)
    tables = seats.tables(some, turn) if turn else np.minimum(seats.n[some], 1)
    summed = (np.bincount(of[some], tables, len(shard.words)).astype(np.int64) for of in (shard.context, shard.word))
    return pa.Table.from_batches([shard.asks(shard.words, buckets, seats.places if turn else shard.words, shard.n_words, *summed)])


def _scored(row: pa.Table, answers: pa.Table, totals: tuple[int, int, int], known: int) -> pa.Table:
    """The texts of a shard with their scores."""
    seats = Seats(row, answers, totals)
    shard, some = seats.shard, np.flatnonzero(seats.n)
    tables = np.zeros(len(seats.n))  # a chance is linear in the tables, so their mean gives its mean
    for turn in range(BURN_IN + 1, BURN_IN + 1 + SAMPLES):
        tables[some] += seats.tables(some, turn) / SAMPLES
    mean = chance(seats.n, tables, seats.n_words[shard.context], seats.as_context[shard.context], seats.above[shard.word])
    begin = np.cumsum(shard.lengths) - shard.lengths
    add = lambda values: np.add.reduceat(values, begin)
    base = np.log10((seats.n_words + 0.1) / (known + 0.1 * (totals[2] + 1)))
    columns = [shard.doc_ids, shard.lengths, add((seats.n_words > 0).astype(np.int64)[shard.sequence]), add(base[shard.sequence]), add(np.log10(mean)[shard.pair])]
    return pa.table(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; other columns are ignored) by a model of nine tenths of them.

    Held out are the documents whose CRC-32 of the id, as text, ends in 0; a null id is
    not held out. Words are taken in lower case, each text has an end, and a null text
    counts as empty. Returns, for each row, doc_id, held_out, n_tokens, n_known (seen in
    training), train_tokens, base_score (smoothed single words) and score, both as the
    log10 probability of the text.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(_shards, SHARDS)
    shards = shards.repartition(partitions, "shard").persist(StorageLevel.DISK_ONLY)  # keeps its partitions, so that only answers move
    buckets = max(1, shards.count())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = Shard(batch.slice(k, 1))
                yield shard.asks(shard.pairs, buckets, shard.pairs, shard.n_pairs)

    pairs = stored(shards.mapInArrow(ask, ASKS).groupBy("bucket").applyInArrow(_count_pairs, ANSWERS), "pairs")
    answers, totals, known = pairs, None, 0
    with_answers = lambda: shards.groupBy("shard").cogroup(answers.groupBy("shard"))
    for turn in range(BURN_IN + 1):
        new = (STRENGTH + DISCOUNT * totals[1]) / (totals[2] + 1) if totals else 0.0
        asks = with_answers().applyInArrow(partial(_sweep, turn=turn, buckets=buckets, totals=totals), ASKS)
        counted = stored(asks.groupBy("bucket").applyInArrow(_count_words(turn, new), ANSWERS), "words")
        customers, tables, known, types = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("customers", "tables", "known", "types"))).first()
        answers, totals = pairs.union(counted), (customers, tables, types)
    out = with_answers().applyInArrow(partial(_scored, totals=totals, known=known), RESULT)
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(known).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its score under a model of the corpus."""
    return score_documents(documents(spark, data_dir))
