"""Avro schemas and the binary encoding of flat records.

``RecordDecoder`` and ``RecordEncoder`` work one datum at a time. They are the
reference for, and the fallback of, the column-wise codec in
``eventgate.functions.avro_columns``, which the Spark steps use.

Supported records are flat: fields of primitive type, ``enum``, the ``date``,
``timestamp-millis`` and ``timestamp-micros`` logical types, and unions of
those with ``null``. Anything else is refused when the decoder is built, so an
unsupported contract fails at plan time instead of on the executors.

Schema parsing, validation and the BACKWARD compatibility test follow the
schema-resolution rules of the Avro 1.x specification.
"""

from __future__ import annotations

import json
import re
import struct
from typing import Any

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Writer type -> reader types it may be read as (Avro specification, "Schema Resolution").
PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}


class SchemaError(ValueError):
    """The text is not a valid Avro schema, or uses a type the codec does not support."""


# --------------------------------------------------------------------------- parsing


def parse(text: str) -> dict:
    """Parse Avro schema JSON text into a normalised tree of dicts.

    Every node has a ``type`` key: a primitive name, ``record``, ``enum``,
    ``array``, ``map``, ``fixed`` or ``union``. Named types are resolved.
    Raises :class:`SchemaError` when the text is not JSON or not a valid schema.
    """
    try:
        raw = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise SchemaError(f"not JSON: {exc}") from None
    return _normalise(raw, {}, None)


def is_valid(text: str) -> bool:
    """True when the text parses as a valid Avro schema."""
    try:
        parse(text)
    except SchemaError:
        return False
    return True


def canonical_json(text: str) -> str | None:
    """Layout- and key-order-independent form of a JSON text, or None if it is not JSON."""
    try:
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
    except (TypeError, ValueError):
        return None


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _check_name(name: Any) -> str:
    if not isinstance(name, str) or not all(_NAME.fullmatch(p) for p in name.split(".")):
        raise SchemaError(f"bad name {name!r}")
    return name


def _normalise(raw: Any, names: dict, namespace: str | None) -> dict:
    if isinstance(raw, str):
        if raw in PRIMITIVES:
            return {"type": raw}
        full = _fullname(raw, namespace)
        for key in (full, raw):
            if key in names:
                return names[key]
        raise SchemaError(f"unknown type {raw!r}")
    if isinstance(raw, list):
        branches = [_normalise(b, names, namespace) for b in raw]
        seen = set()
        for b in branches:
            if b["type"] == "union":
                raise SchemaError("nested union")
            tag = b.get("name") if b["type"] in ("record", "enum", "fixed") else b["type"]
            if tag in seen:
                raise SchemaError(f"duplicate union branch {tag}")
            seen.add(tag)
        return {"type": "union", "branches": branches}
    if not isinstance(raw, dict) or "type" not in raw:
        raise SchemaError(f"bad schema node {raw!r}")
    kind = raw["type"]
    if isinstance(kind, (dict, list)):
        return _normalise(kind, names, namespace)
    if kind in PRIMITIVES:
        node = {"type": kind}
        if isinstance(raw.get("logicalType"), str):
            node["logical"] = raw["logicalType"]
        return node
    if kind in ("record", "error", "enum", "fixed"):
        ns = raw.get("namespace", namespace)
        if ns is not None and not isinstance(ns, str):
            raise SchemaError("bad namespace")
        full = _fullname(_check_name(raw.get("name")), ns or None)
        ns = full.rsplit(".", 1)[0] if "." in full else None
        short = full.rsplit(".", 1)[-1]
        if full in names:
            raise SchemaError(f"{full} is defined twice")
        if kind == "enum":
            symbols = raw.get("symbols")
            if not isinstance(symbols, list) or len(set(map(str, symbols))) != len(symbols):
                raise SchemaError("bad enum symbols")
            for s in symbols:
                if not isinstance(s, str) or not _NAME.fullmatch(s):
                    raise SchemaError(f"bad enum symbol {s!r}")
            node = {"type": "enum", "name": short, "fullname": full, "symbols": list(symbols)}
            names[full] = node
            return node
        if kind == "fixed":
            size = raw.get("size")
            if not isinstance(size, int) or isinstance(size, bool) or size < 0:
                raise SchemaError("bad fixed size")
            node = {"type": "fixed", "name": short, "fullname": full, "size": size}
            names[full] = node
            return node
        fields_raw = raw.get("fields")
        if not isinstance(fields_raw, list):
            raise SchemaError("record without a fields list")
        node = {"type": "record", "name": short, "fullname": full, "fields": []}
        names[full] = node
        seen = set()
        for f in fields_raw:
            if not isinstance(f, dict) or "type" not in f:
                raise SchemaError(f"bad field {f!r}")
            fname = _check_name(f.get("name"))
            if fname in seen:
                raise SchemaError(f"duplicate field {fname}")
            seen.add(fname)
            ftype = _normalise(f["type"], names, ns)
            field = {"name": fname, "type": ftype, "has_default": "default" in f}
            if "default" in f:
                if not _default_ok(ftype, f["default"]):
                    raise SchemaError(f"bad default for {fname}")
                field["default"] = f["default"]
            node["fields"].append(field)
        return node
    if kind == "array":
        if "items" not in raw:
            raise SchemaError("array without items")
        return {"type": "array", "items": _normalise(raw["items"], names, namespace)}
    if kind == "map":
        if "values" not in raw:
            raise SchemaError("map without values")
        return {"type": "map", "values": _normalise(raw["values"], names, namespace)}
    if isinstance(kind, str):
        full = _fullname(kind, namespace)
        for key in (full, kind):
            if key in names:
                return names[key]
    raise SchemaError(f"unknown type {kind!r}")


def _default_ok(node: dict, value: Any) -> bool:
    kind = node["type"]
    if kind == "union":
        return _default_ok(node["branches"][0], value)
    if kind == "null":
        return value is None
    if kind == "boolean":
        return isinstance(value, bool)
    if kind in ("int", "long"):
        return isinstance(value, int) and not isinstance(value, bool)
    if kind in ("float", "double"):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind in ("string", "bytes", "fixed"):
        return isinstance(value, str)
    if kind == "enum":
        return value in node["symbols"]
    if kind == "array":
        return isinstance(value, list)
    if kind in ("map", "record"):
        return isinstance(value, dict)
    return False


# --------------------------------------------------------------------------- compatibility


def can_read(reader: dict, writer: dict, open_pairs: frozenset = frozenset()) -> bool:
    """True when data written with ``writer`` can be read with ``reader``.

    ``open_pairs`` holds the record pairs being compared further out; meeting one
    again, inside a recursive type, adds no condition.
    """
    rk, wk = reader["type"], writer["type"]
    if wk == "union":
        return all(can_read(reader, b, open_pairs) for b in writer["branches"])
    if rk == "union":
        return any(can_read(b, writer, open_pairs) for b in reader["branches"])
    if rk != wk:
        return rk in PROMOTIONS.get(wk, ())
    if rk in PRIMITIVES:
        return True
    if rk == "record":
        if reader["name"] != writer["name"]:
            return False
        pair = (id(reader), id(writer))
        if pair in open_pairs:
            return True
        open_pairs |= {pair}
        written = {f["name"]: f for f in writer["fields"]}
        for f in reader["fields"]:
            w = written.get(f["name"])
            if w is None:
                if not f["has_default"]:
                    return False
            elif not can_read(f["type"], w["type"], open_pairs):
                return False
        return True
    if rk == "enum":
        return reader["name"] == writer["name"] and set(writer["symbols"]) <= set(reader["symbols"])
    if rk == "fixed":
        return reader["name"] == writer["name"] and reader["size"] == writer["size"]
    if rk == "array":
        return can_read(reader["items"], writer["items"], open_pairs)
    if rk == "map":
        return can_read(reader["values"], writer["values"], open_pairs)
    return False


def backward_compatible(reader_text: str, writer_text: str | None) -> bool:
    """BACKWARD test: can ``reader_text`` read what ``writer_text`` wrote?

    An invalid reader is never compatible; with no writer (a new subject) any
    valid reader is.
    """
    try:
        reader = parse(reader_text)
    except SchemaError:
        return False
    if writer_text is None:
        return True
    try:
        writer = parse(writer_text)
    except SchemaError:
        return False
    return can_read(reader, writer)


# --------------------------------------------------------------------------- flat record codec

# Column kinds of a decoded flat record, as Spark and Arrow see them.
SPARK_TYPES = {
    "string": "string",
    "enum": "string",
    "bytes": "binary",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp",
}


def _value_kind(node: dict) -> str:
    """Kind of a non-union reader type; raises SchemaError if unsupported."""
    kind = node["type"]
    logical = node.get("logical")
    if kind == "int" and logical == "date":
        return "date"
    if kind == "long" and logical in ("timestamp-millis", "timestamp-micros"):
        return "timestamp"
    if kind in SPARK_TYPES:
        return kind
    raise SchemaError(f"unsupported field type {kind}")


def _field_kind(node: dict) -> tuple[str, bool]:
    """(kind, nullable) of a reader field type."""
    if node["type"] == "union":
        non_null = [b for b in node["branches"] if b["type"] != "null"]
        if len(non_null) != 1:
            raise SchemaError("only unions of null and one type are supported")
        return _value_kind(non_null[0]), True
    return _value_kind(node), False


def record_columns(text: str) -> list[tuple[str, str]]:
    """(field name, Spark SQL type) of each field of a flat record schema."""
    node = parse(text)
    if node["type"] != "record":
        raise SchemaError("the contract must be a record")
    return [(f["name"], SPARK_TYPES[_field_kind(f["type"])[0]]) for f in node["fields"]]


def spark_ddl(text: str) -> str:
    """Spark DDL of the flat record described by a schema text."""
    return ", ".join(f"`{name}` {kind}" for name, kind in record_columns(text))


class _Fail(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    b = buf[pos]
    pos += 1
    n = b & 0x7F
    shift = 7
    while b & 0x80:
        if shift > 63:
            raise _Fail
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
    return (n >> 1) ^ -(n & 1), pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    size, pos = _read_long(buf, pos)
    end = pos + size
    if size < 0 or end > len(buf):
        raise _Fail
    return buf[pos:end], end


_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def _reader_for(writer: dict):
    """A function (buf, pos) -> (python value, pos) reading one datum of ``writer``."""
    kind = writer["type"]
    if kind == "null":
        return lambda buf, pos: (None, pos)
    if kind == "boolean":

        def read_bool(buf, pos):
            b = buf[pos]
            if b > 1:
                raise _Fail
            return b == 1, pos + 1

        return read_bool
    if kind == "int":

        def read_int(buf, pos):
            v, pos = _read_long(buf, pos)
            if v < _INT_MIN or v > _INT_MAX:
                raise _Fail
            return v, pos

        return read_int
    if kind == "long":

        def read_long(buf, pos):
            v, pos = _read_long(buf, pos)
            if v < _LONG_MIN or v > _LONG_MAX:
                raise _Fail
            return v, pos

        return read_long
    if kind == "double":

        def read_double(buf, pos):
            if pos + 8 > len(buf):
                raise _Fail
            return struct.unpack_from("<d", buf, pos)[0], pos + 8

        return read_double
    if kind == "float":

        def read_float(buf, pos):
            if pos + 4 > len(buf):
                raise _Fail
            return struct.unpack_from("<f", buf, pos)[0], pos + 4

        return read_float
    if kind == "bytes":
        return _read_bytes
    if kind == "string":

        def read_string(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            try:
                return raw.decode("utf-8"), pos
            except UnicodeDecodeError:
                raise _Fail from None

        return read_string
    if kind == "enum":
        symbols = writer["symbols"]
        count = len(symbols)

        def read_enum(buf, pos):
            i, pos = _read_long(buf, pos)
            if i < 0 or i >= count:
                raise _Fail
            return symbols[i], pos

        return read_enum
    if kind == "union":
        branches = [(b, _reader_for(b)) for b in writer["branches"]]
        count = len(branches)

        def read_union(buf, pos):
            i, pos = _read_long(buf, pos)
            if i < 0 or i >= count:
                raise _Fail
            value, pos = branches[i][1](buf, pos)
            return (i, value), pos

        return read_union
    raise SchemaError(f"unsupported writer type {kind}")


def _to_micros(millis: int) -> int:
    """Milliseconds to microseconds; a value that leaves the 64-bit range fails the row."""
    micros = millis * 1000
    if micros < _LONG_MIN or micros > _LONG_MAX:
        raise _Fail
    return micros


def _convert_for(reader: dict, writer: dict):
    """A function mapping a value read with ``writer`` to the reader's column value.

    Raises SchemaError when the types cannot be resolved at all; the returned
    function raises _Fail for a datum that cannot be resolved (an enum symbol the
    reader lacks, a union branch with no reader match).
    """
    if writer["type"] == "union":
        per_branch = []
        for b in writer["branches"]:
            try:
                per_branch.append(_convert_for(reader, b))
            except SchemaError:
                per_branch.append(None)

        def from_union(tagged):
            i, value = tagged
            conv = per_branch[i]
            if conv is None:
                raise _Fail
            return conv(value)

        return from_union
    if reader["type"] == "union":
        if writer["type"] == "null":
            if any(b["type"] == "null" for b in reader["branches"]):
                return lambda v: None
            raise SchemaError("null written to a non-null reader")
        for b in reader["branches"]:
            if b["type"] != "null":
                return _convert_for(b, writer)
        raise SchemaError("no union branch matches")
    rk, wk = reader["type"], writer["type"]
    if rk == "enum":
        if wk != "enum":
            raise SchemaError("enum read from non-enum")
        allowed = set(reader["symbols"])

        def to_symbol(v):
            if v not in allowed:
                raise _Fail
            return v

        return to_symbol
    if rk == wk:
        if rk == "long" and reader.get("logical") == "timestamp-millis":
            millis = writer.get("logical") != "timestamp-micros"
            return _to_micros if millis else (lambda v: v)
        if rk == "long" and reader.get("logical") == "timestamp-micros":
            return _to_micros if writer.get("logical") == "timestamp-millis" else (lambda v: v)
        return lambda v: v
    if rk not in PROMOTIONS.get(wk, ()):
        raise SchemaError(f"cannot read {wk} as {rk}")
    if rk in ("float", "double"):
        return float
    if rk == "string":
        return lambda v: v.decode("utf-8")
    if rk == "bytes":
        return lambda v: v.encode("utf-8")
    return lambda v: v


def _default_value(field: dict):
    node = field["type"]
    value = field.get("default")
    if node["type"] == "union":
        node = node["branches"][0]
    if value is None:
        return None
    if node["type"] == "bytes":
        return value.encode("latin-1")
    if node["type"] == "long" and node.get("logical") == "timestamp-millis":
        return value * 1000
    if node["type"] in ("float", "double"):
        return float(value)
    return value


class RecordDecoder:
    """Decodes Avro binary bodies into rows of the reader's flat record.

    ``writer_text`` defaults to the reader; when they differ, the datum is
    resolved: writer-only fields are skipped, reader-only fields take their
    default, and types are promoted. A body that is truncated, has trailing
    bytes, a bad length, enum index or union index decodes to None.
    """

    def __init__(self, reader_text: str, writer_text: str | None = None):
        reader = parse(reader_text)
        writer = parse(writer_text) if writer_text is not None else reader
        if reader["type"] != "record" or writer["type"] != "record":
            raise SchemaError("the contract must be a record")
        self.columns = [(f["name"], SPARK_TYPES[_field_kind(f["type"])[0]]) for f in reader["fields"]]
        reader_pos = {f["name"]: i for i, f in enumerate(reader["fields"])}
        self.width = len(reader["fields"])
        self.steps = []
        for wf in writer["fields"]:
            read = _reader_for(wf["type"])
            slot = reader_pos.get(wf["name"])
            conv = None
            if slot is not None:
                conv = _convert_for(reader["fields"][slot]["type"], wf["type"])
            self.steps.append((read, slot, conv))
        written = {wf["name"] for wf in writer["fields"]}
        self.defaults = []
        for i, rf in enumerate(reader["fields"]):
            if rf["name"] not in written:
                if not rf["has_default"]:
                    raise SchemaError(f"reader field {rf['name']} has no default")
                self.defaults.append((i, _default_value(rf)))

    def decode(self, body: bytes | None) -> list | None:
        if body is None:
            return None
        row = [None] * self.width
        pos = 0
        try:
            for read, slot, conv in self.steps:
                value, pos = read(body, pos)
                if slot is not None:
                    row[slot] = conv(value)
        except (_Fail, IndexError, struct.error, UnicodeDecodeError, OverflowError):
            return None
        if pos != len(body):
            return None
        for i, value in self.defaults:
            row[i] = value
        return row


def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


class RecordEncoder:
    """Encodes rows of a flat record into Avro binary bodies.

    Row values are already in wire units: enum symbols as their index, dates as
    days since the epoch, timestamps as whole milliseconds (or microseconds for
    ``timestamp-micros``). A null in a non-null field raises ValueError.
    """

    def __init__(self, schema_text: str):
        node = parse(schema_text)
        if node["type"] != "record":
            raise SchemaError("the contract must be a record")
        self.writers = [self._writer(f["type"]) for f in node["fields"]]
        self.columns = [f["name"] for f in node["fields"]]

    def _writer(self, node: dict):
        kind = node["type"]
        if kind == "union":
            branches = node["branches"]
            null_at = next((i for i, b in enumerate(branches) if b["type"] == "null"), None)
            value_at = next(i for i, b in enumerate(branches) if b["type"] != "null")
            inner = self._writer(branches[value_at])

            def write_union(v):
                if v is None:
                    if null_at is None:
                        raise ValueError("null for a non-null union")
                    return _zigzag(null_at)
                return _zigzag(value_at) + inner(v)

            return write_union

        def need(v):
            if v is None:
                raise ValueError("null value for a required field")
            return v

        if kind == "null":
            return lambda v: b""
        if kind == "boolean":
            return lambda v: b"\x01" if need(v) else b"\x00"
        if kind in ("int", "long", "enum"):
            return lambda v: _zigzag(int(need(v)))
        if kind == "double":
            return lambda v: struct.pack("<d", need(v))
        if kind == "float":
            return lambda v: struct.pack("<f", need(v))
        if kind == "string":

            def write_string(v):
                raw = need(v).encode("utf-8")
                return _zigzag(len(raw)) + raw

            return write_string
        if kind == "bytes":
            return lambda v: _zigzag(len(need(v))) + bytes(v)
        raise SchemaError(f"unsupported field type {kind}")

    def encode(self, row) -> bytes:
        return b"".join(w(v) for w, v in zip(self.writers, row))
