"""The Avro codec: golden bytes, round trips, corrupt bodies and schema resolution."""

import math

import pytest
from hypothesis import given, settings, strategies as st

from eventgate.functions import avro

SUBJECT = "claims.events-value"
# A made-up claim record under version 1, as the Apache Avro Java library encodes it.
GOLDEN_V1 = bytes.fromhex(
    "0e616234312d3037" "14434c4d30303030353132" "0a4d42523737" "0850525639" "04" "295c8fc2f56f9740" "0a5335322e35" "febf02" "bad794a7ff66"
)
STATUS_AT = 30  # the byte that holds the status
GOOD = ["ab41-07", "CLM0000512", "MBR77", "PRV9", "DENIED", 1499.99, "S52.5", 20479, 1769433372125 * 1000]


@pytest.fixture(scope="module")
def v1(registry_texts):
    return registry_texts[(SUBJECT, 1)]


@pytest.fixture(scope="module")
def v2(registry_texts):
    return registry_texts[(SUBJECT, 2)]


def test_golden_frame_decodes(v1):
    assert avro.RecordDecoder(v1).decode(GOLDEN_V1) == GOOD


def test_encoder_writes_golden_bytes(v1):
    wire = [*GOOD[:4], 2, *GOOD[5:8], GOOD[8] // 1000]
    assert avro.RecordEncoder(v1).encode(wire) == GOLDEN_V1


def test_v1_body_resolves_to_v2_with_default(v1, v2):
    assert avro.RecordDecoder(v2, v1).decode(GOLDEN_V1) == GOOD + [None]


# Deliberately corrupted bodies, made up for the test.
@pytest.mark.parametrize(
    "body",
    [
        GOLDEN_V1[:-3],  # cut off
        GOLDEN_V1 + b"\x00",  # trailing byte
        b"",
        b"\x01",  # negative string length
        GOLDEN_V1[:STATUS_AT] + b"\x08" + GOLDEN_V1[STATUS_AT + 1 :],  # enum index 4
        b"\xff" * 12,  # varint too long
    ],
)
def test_corrupt_bodies_decode_to_none(v1, body):
    assert avro.RecordDecoder(v1).decode(body) is None


def test_v1_body_under_v2_fails(v2):
    assert avro.RecordDecoder(v2).decode(GOLDEN_V1) is None


text = st.text(max_size=40)


@settings(max_examples=200, deadline=None)
@given(
    ids=st.lists(text, min_size=4, max_size=4),
    status=st.integers(0, 3),
    amount=st.floats(allow_nan=True, allow_infinity=True),
    code=text,
    day=st.integers(-719162, 2932896),
    millis=st.integers(-(2**40), 2**42),
    place=st.one_of(st.none(), text),
)
def test_round_trip(v2, ids, status, amount, code, day, millis, place):
    wire = [*ids, status, amount, code, day, millis, place]
    body = avro.RecordEncoder(v2).encode(wire)
    got = avro.RecordDecoder(v2).decode(body)
    symbols = ["SUBMITTED", "APPROVED", "DENIED", "PENDING_REVIEW"]
    want = [*ids, symbols[status], amount, code, day, millis * 1000, place]
    assert got[:5] == want[:5] and got[6:] == want[6:]
    assert got[5] == amount or (math.isnan(got[5]) and math.isnan(amount))


def record(fields, name="R"):
    import json

    return json.dumps({"type": "record", "name": name, "fields": fields})


def f(name, type_, **kw):
    return {"name": name, "type": type_, **kw}


BASE = [f("a", "string"), f("n", "int"), f("s", {"type": "enum", "name": "E", "symbols": ["X", "Y"]})]


@pytest.mark.parametrize(
    "reader,ok",
    [
        (BASE + [f("p", ["null", "string"], default=None)], True),  # add a defaulted field
        (BASE[:2], True),  # drop a field
        ([BASE[0], f("n", "long"), BASE[2]], True),  # int to long
        ([f("a", "bytes"), BASE[1], BASE[2]], True),  # string to bytes
        ([f("a", ["null", "string"]), BASE[1], BASE[2]], True),  # make a field nullable
        (BASE[:2] + [f("s", {"type": "enum", "name": "E", "symbols": ["X", "Y", "Z"]})], True),
        (BASE + [f("q", "string")], False),  # new field without default
        ([BASE[0], f("n", "string"), BASE[2]], False),  # int to string
        (BASE[:2] + [f("s", {"type": "enum", "name": "E", "symbols": ["X"]})], False),  # symbol removed
    ],
)
def test_backward_cases(reader, ok):
    assert avro.backward_compatible(record(reader), record(BASE)) is ok


def test_long_to_int_is_incompatible():
    assert not avro.backward_compatible(record([f("n", "int")]), record([f("n", "long")]))


def test_invalid_texts():
    assert not avro.is_valid('{"type": "record", "name": "R", "fields": [')
    assert not avro.is_valid('{"type": "record", "name": "R"}')
    assert not avro.is_valid('{"type": "nope"}')
    assert avro.is_valid('{"type": "string"}')
    assert not avro.backward_compatible("not json", record(BASE))
    assert avro.backward_compatible(record(BASE), None)


def test_canonical_json_ignores_layout():
    a = '{"type": "record", "name": "R", "fields": []}'
    b = '{\n  "fields": [],\n  "name": "R",\n  "type": "record"\n}'
    assert avro.canonical_json(a) == avro.canonical_json(b)
    assert avro.canonical_json("{") is None
