"""Column-wise decoding gives exactly what the per-row decoder gives, on good and corrupted bodies."""

import json
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from eventgate.functions import avro
from eventgate.functions.avro_columns import ColumnProgram, decode_binary


def rec(fields):
    return json.dumps({"type": "record", "name": "R", "fields": fields})


STATUS = {"type": "enum", "name": "S", "symbols": ["A", "B", "C"]}
WRITER = rec(
    [
        {"name": "s", "type": "string"},
        {"name": "e", "type": STATUS},
        {"name": "d", "type": "double"},
        {"name": "i", "type": "int"},
        {"name": "t", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "o", "type": ["null", "string"]},
        {"name": "f", "type": "float"},
        {"name": "b", "type": "boolean"},
        {"name": "raw", "type": "bytes"},
    ]
)
READERS = [
    WRITER,
    rec(  # promotions, a dropped field, a new defaulted field, a narrower enum
        [
            {"name": "s", "type": "string"},
            {"name": "e", "type": {"type": "enum", "name": "S", "symbols": ["A", "C"]}},
            {"name": "d", "type": "double"},
            {"name": "i", "type": "long"},
            {"name": "t", "type": {"type": "long", "logicalType": "timestamp-millis"}},
            {"name": "o", "type": ["null", "string"]},
            {"name": "f", "type": "double"},
            {"name": "raw", "type": "bytes"},
            {"name": "extra", "type": ["null", "string"], "default": None},
        ]
    ),
]


def bodies(seed=7, count=3000):
    # Random records and deliberately corrupted bodies, made up for the test.
    rnd = random.Random(seed)
    enc = avro.RecordEncoder(WRITER)
    out = []
    for _ in range(count):
        row = [
            "".join(rnd.choice("ab \\t\\u00e9\\u4e2d") for _ in range(rnd.randint(0, 70))),
            rnd.randint(0, 2),
            rnd.choice([0.0, -1.5, float("nan"), float("inf"), rnd.uniform(-1e9, 1e9)]),
            rnd.randint(-(2**31), 2**31 - 1),
            rnd.randint(-(2**50), 2**50),
            rnd.randint(-800000, 3000000),
            rnd.choice([None, "x" * rnd.randint(0, 200)]),
            rnd.uniform(-1e3, 1e3),
            rnd.random() < 0.5,
            bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 9))),
        ]
        body = enc.encode(row)
        kind = rnd.random()
        if kind < 0.15:
            body = body[: rnd.randint(0, len(body))]
        elif kind < 0.3:
            b = bytearray(body)
            for _ in range(rnd.randint(1, 3)):
                b[rnd.randrange(len(b))] = rnd.getrandbits(8)
            body = bytes(b)
        elif kind < 0.35:
            body = body + bytes([rnd.getrandbits(8)])
        elif kind < 0.4:
            body = bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 40)))
        elif kind < 0.42:
            body = None
        out.append(body)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("reader", READERS, ids=["same", "resolved"])
def test_column_decoding_matches_row_decoding(reader):
    data = bodies()
    per_row = avro.RecordDecoder(reader, WRITER)
    want = [per_row.decode(b) for b in data]
    arr = pa.array(data, pa.binary())[5:]  # a sliced array: non-zero offset
    want = want[5:]
    arrays, ok = decode_binary(arr, ColumnProgram(reader, WRITER))
    columns = avro.record_columns(reader)
    plain = []
    for (_, kind), col in zip(columns, arrays):
        if kind == "date":
            col = col.cast(pa.int32())
        elif kind == "timestamp":
            col = col.cast(pa.int64())
        values = col.to_pylist()
        if kind == "float":
            values = [None if v is None else float(np.float32(v)) for v in values]
        plain.append(values)
    got = [[c[i] for c in plain] if ok[i] else None for i in range(len(arr))]
    assert sum(r is None for r in want) > 100 and sum(r is not None for r in want) > 1000
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and all(same(x, y) for x, y in zip(g, w)), (g, w)


def test_long_varint_overflow_fails_in_both():
    reader = rec([{"name": "n", "type": "long"}])
    body = b"\xff" * 9 + b"\x02"  # a tenth byte carrying bits past 64
    assert avro.RecordDecoder(reader).decode(body) is None
    _, ok = decode_binary(pa.array([body], pa.binary()), ColumnProgram(reader))
    assert not ok[0]


def test_column_encoding_matches_row_encoding():
    from eventgate.functions.avro_columns import ColumnEncoder

    rnd = random.Random(3)
    # Random wire rows, some with nulls in required fields, made up for the test.
    rows = []
    for _ in range(2000):
        row = {
            "s": rnd.choice([None, "", "é" * rnd.randint(0, 90)]) if rnd.random() < 0.1 else "ab" * rnd.randint(0, 80),
            "e": rnd.choice([0, 1, 2, 3, -1, None]),
            "d": rnd.choice([1.5, -0.0, float("inf"), None, rnd.uniform(-1e6, 1e6)]),
            "i": rnd.choice([0, -1, 2**31 - 1, -(2**31), 2**31, None]),
            "t": rnd.randint(-(2**55), 2**55),
            "day": rnd.randint(-10**6, 10**6),
            "o": rnd.choice([None, "x" * rnd.randint(0, 130)]),
            "f": rnd.uniform(-10, 10),
            "b": rnd.random() < 0.5,
            "raw": bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 5))),
        }
        rows.append(row)
    schema = pa.struct([("s", pa.string()), ("e", pa.int32()), ("d", pa.float64()), ("i", pa.int64()),
                        ("t", pa.int64()), ("day", pa.int32()), ("o", pa.string()), ("f", pa.float32()),
                        ("b", pa.bool_()), ("raw", pa.binary())])
    arr = pa.array(rows, type=schema)
    got = ColumnEncoder(WRITER).encode(arr).to_pylist()
    enc = avro.RecordEncoder(WRITER)
    for row, g in zip(rows, got):
        values = list(row.values())
        if values[7] is not None:
            values[7] = float(np.float32(values[7]))
        try:
            want = enc.encode(values)
            if not (-(2**31) <= values[3] <= 2**31 - 1) or not (0 <= values[1] <= 2):
                want = None
        except (ValueError, TypeError, OverflowError, __import__("struct").error):
            want = None
        assert g == want, (row, g, want)
