"""Column-wise Avro decoding of a whole Arrow batch with numpy.

All bodies of a batch sit in one Arrow data buffer. Instead of walking each
body in Python, the decoder keeps one read position per row and advances all
rows field by field: varints, fixed-width numbers and length-prefixed strings
are gathered for every row at once. A row whose body is truncated, too long,
or has a bad length, enum index, union branch or UTF-8 text decodes to null,
exactly as ``RecordDecoder.decode`` would.

Only flat records whose fields are read as written, promoted between numeric
types, scaled between timestamp units or mapped between enums have a column
program; ``ColumnProgram`` raises ``SchemaError`` for the rest, and callers use
the per-row decoder for those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventgate.functions import avro

_STRING, _BYTES, _INT, _DOUBLE, _FLOAT, _BOOL, _ENUM = range(7)
_NUMERIC = {"int": 0, "long": 1, "float": 2, "double": 3}
_ARROW = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
}


def arrow_column(values: list, kind: str) -> pa.Array:
    """An Arrow array of a decoded column from Python values (dates as epoch days, timestamps as micros)."""
    if kind == "date":
        return pa.array(values, pa.int32()).cast(pa.date32())
    if kind == "timestamp":
        return pa.array(values, pa.int64()).cast(pa.timestamp("us", tz="UTC"))
    return pa.array(values, _ARROW[kind])


def _column_op(reader: dict | None, writer: dict):
    """(opcode, detail) reading ``writer`` as ``reader``, or None for the per-row path."""
    wk = writer["type"]
    rk = reader["type"] if reader is not None else wk
    if wk == "enum":
        if rk != "enum":
            return None
        allowed = set(reader["symbols"]) if reader is not None else set(writer["symbols"])
        return (_ENUM, [s if s in allowed else None for s in writer["symbols"]])
    if wk in ("string", "bytes"):
        return ((_STRING if wk == "string" else _BYTES), None) if rk == wk else None
    if wk == "boolean":
        return (_BOOL, None) if rk == "boolean" else None
    if wk in _NUMERIC and rk in _NUMERIC and _NUMERIC[rk] >= _NUMERIC[wk]:
        if wk in ("int", "long"):
            scale = 1
            wl = writer.get("logical")
            rl = reader.get("logical") if reader is not None else wl
            if wk == "long" and rk == "long":
                if rl == "timestamp-millis" and wl != "timestamp-micros":
                    scale = 1000
                elif rl == "timestamp-micros" and wl == "timestamp-millis":
                    scale = 1000
            bounds = (avro._INT_MIN, avro._INT_MAX) if wk == "int" else (avro._LONG_MIN, avro._LONG_MAX)
            return (_INT, (bounds, scale))
        return ((_DOUBLE if wk == "double" else _FLOAT), None)
    return None


def _varint(data, pos, ends, ok, present):
    """Read one zigzag varint at ``pos`` for the ``present`` rows, advancing ``pos``; fail bad rows."""
    n = len(pos)
    value = np.zeros(n, dtype=np.uint64)
    active = present & ok
    shift = np.uint64(0)
    top = len(data) - 1
    for _ in range(10):
        if not active.any():
            break
        short = active & (pos >= ends)
        ok &= ~short
        active &= ~short
        byte = data[np.where(active, np.minimum(pos, top), 0)].astype(np.uint64)
        if shift == np.uint64(63):
            # The tenth byte may carry one more bit; anything above is out of range.
            ok &= ~(active & ((byte & np.uint64(0x7F)) > np.uint64(1)))
            active &= ok
        value |= np.where(active, (byte & np.uint64(0x7F)) << shift, np.uint64(0))
        pos += active
        active &= (byte & np.uint64(0x80)) != 0
        shift += np.uint64(7)
    ok &= ~active
    signed = (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)
    return np.where(present & ok, signed, 0)


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``data[start[i]:start[i]+size[i]]``; returns (bytes, int32 offsets)."""
    offsets = np.zeros(len(size) + 1, dtype=np.int64)
    np.cumsum(size, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return np.zeros(0, np.uint8), offsets.astype(np.int32)
    index = np.repeat(start - offsets[:-1], size) + np.arange(total, dtype=np.int64)
    return data[index], offsets.astype(np.int32)


def _utf8_ok(binary: pa.Array) -> np.ndarray:
    """Per-row UTF-8 validity of a binary array (nulls count as valid)."""
    try:
        binary.cast(pa.string())
        return np.ones(len(binary), dtype=bool)
    except pa.ArrowInvalid:
        out = np.ones(len(binary), dtype=bool)
        for i, raw in enumerate(binary.to_pylist()):
            if raw is not None:
                try:
                    raw.decode("utf-8")
                except UnicodeDecodeError:
                    out[i] = False
        return out


class ColumnProgram:
    """The per-field steps of one (reader, writer) pair, run over many bodies at once."""

    def __init__(self, reader_json: str, writer_json: str | None = None):
        reader = avro.parse(reader_json)
        writer = avro.parse(writer_json) if writer_json is not None else reader
        self.columns = avro.record_columns(reader_json)
        slots = {f["name"]: i for i, f in enumerate(reader["fields"])}
        self.steps = []
        for wf in writer["fields"]:
            slot = slots.get(wf["name"])
            rtype = reader["fields"][slot]["type"] if slot is not None else None
            wtype = wf["type"]
            null_at = None
            if wtype["type"] == "union":
                branches = wtype["branches"]
                if len(branches) != 2 or sum(b["type"] == "null" for b in branches) != 1:
                    raise avro.SchemaError("union needs the per-row decoder")
                null_at = 0 if branches[0]["type"] == "null" else 1
                wtype = branches[1 - null_at]
                if rtype is not None:
                    if rtype["type"] != "union":
                        raise avro.SchemaError("nullable written, required read")
                    rtype = next(b for b in rtype["branches"] if b["type"] != "null")
            elif rtype is not None and rtype["type"] == "union":
                non_null = [b for b in rtype["branches"] if b["type"] != "null"]
                if len(non_null) != 1:
                    raise avro.SchemaError("union needs the per-row decoder")
                rtype = non_null[0]
            op = _column_op(rtype, wtype)
            if op is None:
                raise avro.SchemaError("field needs the per-row decoder")
            self.steps.append((slot, null_at, op))
        written = {wf["name"] for wf in writer["fields"]}
        self.defaults = {}
        for i, rf in enumerate(reader["fields"]):
            if rf["name"] not in written:
                if not rf["has_default"]:
                    raise avro.SchemaError(f"reader field {rf['name']} has no default")
                self.defaults[i] = avro._default_value(rf)

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list, np.ndarray]:
        """Decode the bodies ``data[starts[i]:ends[i]]``; returns (one array per reader field, ok mask)."""
        n = len(starts)
        pos = starts.astype(np.int64).copy()
        ends = ends.astype(np.int64)
        ok = np.ones(n, dtype=bool)
        read = {}
        for slot, null_at, (op, detail) in self.steps:
            present = ok.copy()
            if null_at is not None:
                branch = _varint(data, pos, ends, ok, present)
                ok &= ~(present & (branch != 0) & (branch != 1))
                present &= ok & (branch != null_at)
            value = self._read(op, detail, data, pos, ends, ok, present)
            if slot is not None:
                read[slot] = (op, detail, value, present)
        ok &= pos == ends
        texts = {}
        for slot, (op, detail, value, present) in read.items():
            if op in (_STRING, _BYTES):
                start, size = value
                keep = present & ok
                body, offsets = _gather(data, start, np.where(keep, size, 0))
                validity = pa.array(keep).buffers()[1]
                binary = pa.Array.from_buffers(
                    pa.binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(body)]
                )
                if op == _STRING:
                    ok &= _utf8_ok(binary)
                texts[slot] = binary
        arrays = []
        for i, (_, kind) in enumerate(self.columns):
            if i in self.defaults:
                arrays.append(arrow_column([self.defaults[i]] * n, kind))
                continue
            op, detail, value, present = read[i]
            arrays.append(_finish(op, detail, kind, value, present & ok, texts.get(i)))
        return arrays, ok

    @staticmethod
    def _read(op, detail, data, pos, ends, ok, present):
        top = len(data) - 1
        if op in (_STRING, _BYTES):
            size = _varint(data, pos, ends, ok, present)
            ok &= ~(present & ((size < 0) | (pos + size > ends)))
            present &= ok
            size = np.where(present, size, 0)
            start = pos.copy()
            pos += size
            return (start, size)
        if op == _INT:
            (low, high), scale = detail
            value = _varint(data, pos, ends, ok, present)
            if scale != 1:
                # A scaled value must stay inside the 64-bit range.
                low = max(low, -(2**63) // scale + 1)
                high = min(high, (2**63 - 1) // scale)
            ok &= ~(present & ((value < low) | (value > high)))
            return np.where(present & ok, value, 0) * scale if scale != 1 else value
        if op in (_DOUBLE, _FLOAT):
            width = 8 if op == _DOUBLE else 4
            ok &= ~(present & (pos + width > ends))
            present &= ok
            idx = np.where(present, pos, 0)[:, None] + np.arange(width)
            chunk = data[np.clip(idx, 0, max(top, 0))] if top >= 0 else np.zeros((len(pos), width), np.uint8)
            pos += np.where(present, width, 0)
            return np.ascontiguousarray(chunk, dtype=np.uint8).view("<f8" if width == 8 else "<f4").reshape(-1)
        if op == _BOOL:
            ok &= ~(present & (pos >= ends))
            present &= ok
            byte = data[np.where(present, np.minimum(pos, top), 0)] if top >= 0 else np.zeros(len(pos), np.uint8)
            ok &= ~(present & (byte > 1))
            pos += present
            return byte == 1
        if op == _ENUM:
            index = _varint(data, pos, ends, ok, present)
            count = len(detail)
            ok &= ~(present & ((index < 0) | (index >= count)))
            mapped = np.array([s is not None for s in detail] + [True])
            ok &= ~(present & ~mapped[np.where(present & ok, index, count)])
            return index
        raise avro.SchemaError("unknown opcode")


def _finish(op, detail, kind, value, present, text) -> pa.Array:
    missing = ~present
    if op in (_STRING, _BYTES):
        text = pc.if_else(pa.array(present), text, pa.scalar(None, pa.binary()))
        return text.cast(pa.string()) if op == _STRING else text
    if op == _ENUM:
        symbols = pa.array([s if s is not None else "" for s in detail], pa.string())
        return symbols.take(pa.array(np.where(present, value, 0), mask=missing))
    if op == _INT:
        arr = pa.array(np.where(present, value, 0), mask=missing)
        if kind == "date":
            return arr.cast(pa.int32()).cast(pa.date32())
        if kind == "timestamp":
            return arr.cast(pa.timestamp("us", tz="UTC"))
        return arr.cast(_ARROW[kind])
    if op in (_DOUBLE, _FLOAT):
        return pa.array(np.where(present, value, 0), mask=missing).cast(_ARROW[kind])
    if op == _BOOL:
        return pa.array(value, mask=missing)
    raise avro.SchemaError("unknown opcode")


def decode_binary(bodies: pa.Array, program: ColumnProgram) -> tuple[list, np.ndarray]:
    """Run ``program`` over a binary Arrow array; null bodies fail."""
    bodies = bodies.cast(pa.large_binary()) if pa.types.is_binary(bodies.type) else bodies
    n = len(bodies)
    _, offsets_buf, data_buf = bodies.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64, count=n + 1, offset=bodies.offset * 8)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    arrays, ok = program.run(data, offsets[:-1], offsets[1:])
    ok &= bodies.is_valid().to_numpy(zero_copy_only=False)
    return arrays, ok


# --------------------------------------------------------------------------- encoding


def _varint_sizes(u: np.ndarray) -> np.ndarray:
    """Bytes needed by each unsigned varint."""
    size = np.ones(len(u), dtype=np.int64)
    rest = u >> np.uint64(7)
    while rest.any():
        more = rest != 0
        size += more
        rest = rest >> np.uint64(7)
    return size


def _put_varints(out: np.ndarray, at: np.ndarray, u: np.ndarray, size: np.ndarray, rows: np.ndarray) -> None:
    """Write the varint ``u`` of each selected row at ``at``."""
    for j in range(int(size[rows].max(initial=0))):
        sel = rows & (size > j)
        byte = (u[sel] >> np.uint64(7 * j)) & np.uint64(0x7F)
        byte |= np.where(size[sel] > j + 1, np.uint64(0x80), np.uint64(0))
        out[at[sel] + j] = byte.astype(np.uint8)


def _zigzag(values: np.ndarray) -> np.ndarray:
    v = values.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).astype(np.uint64)


class ColumnEncoder:
    """Encodes a struct array of wire values into Avro bodies, column by column.

    Fields are in schema order: strings and bytes as given, enum symbols as
    their index, dates as epoch days, timestamps as epoch milliseconds (or
    microseconds for ``timestamp-micros``). A row with a null in a field the
    schema does not allow to be null, or an out-of-range value, encodes to null.
    """

    def __init__(self, schema_json: str):
        node = avro.parse(schema_json)
        if node["type"] != "record":
            raise avro.SchemaError("the contract must be a record")
        self.fields = []
        for f in node["fields"]:
            t = f["type"]
            null_at = None
            if t["type"] == "union":
                branches = t["branches"]
                if len(branches) != 2 or sum(b["type"] == "null" for b in branches) != 1:
                    raise avro.SchemaError("only unions of null and one type are supported")
                null_at = 0 if branches[0]["type"] == "null" else 1
                t = branches[1 - null_at]
            kind = t["type"]
            if kind not in ("string", "bytes", "int", "long", "enum", "double", "float", "boolean"):
                raise avro.SchemaError(f"unsupported field type {kind}")
            limit = len(t["symbols"]) if kind == "enum" else None
            self.fields.append((kind, null_at, limit))

    def encode(self, rows: pa.StructArray) -> pa.Array:
        n = len(rows)
        ok = rows.is_valid().to_numpy(zero_copy_only=False).copy()
        pieces = []
        for i, (kind, null_at, limit) in enumerate(self.fields):
            col = rows.field(i)
            valid = col.is_valid().to_numpy(zero_copy_only=False)
            if null_at is None:
                ok &= valid
            size = np.zeros(n, dtype=np.int64)
            piece = {"kind": kind, "present": valid.copy(), "null_at": null_at}
            if null_at is not None:
                branch = np.where(valid, 1 - null_at, null_at).astype(np.int64)
                piece["branch"] = _zigzag(branch)
                size += 1
            if kind in ("string", "bytes"):
                binary = col.cast(pa.large_binary()) if kind == "bytes" else col.cast(pa.large_string())
                _, offs, data = binary.buffers()
                offsets = np.frombuffer(offs, dtype=np.int64, count=n + 1, offset=binary.offset * 8)
                lengths = np.where(valid, offsets[1:] - offsets[:-1], 0)
                piece.update(src=np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8),
                             start=offsets[:-1], length=lengths, u=_zigzag(lengths))
                piece["usize"] = _varint_sizes(piece["u"])
                size += np.where(valid, piece["usize"] + lengths, 0)
            elif kind in ("int", "long", "enum"):
                values = np.where(valid, col.fill_null(0).cast(pa.int64()).to_numpy(zero_copy_only=False), 0)
                if kind == "int":
                    ok &= ~valid | ((values >= avro._INT_MIN) & (values <= avro._INT_MAX))
                if kind == "enum":
                    ok &= ~valid | ((values >= 0) & (values < limit))
                piece["u"] = _zigzag(values)
                piece["usize"] = _varint_sizes(piece["u"])
                size += np.where(valid, piece["usize"], 0)
            elif kind in ("double", "float"):
                width = 8 if kind == "double" else 4
                values = col.fill_null(0).cast(pa.float64() if width == 8 else pa.float32())
                piece["raw"] = values.to_numpy(zero_copy_only=False).astype("<f8" if width == 8 else "<f4").view(np.uint8).reshape(n, width)
                size += np.where(valid, width, 0)
            else:
                piece["raw"] = col.fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint8).reshape(n, 1)
                size += np.where(valid, 1, 0)
            piece["size"] = size
            pieces.append(piece)
        row_size = np.zeros(n, dtype=np.int64)
        for p in pieces:
            row_size += np.where(ok, p["size"], 0)
        offsets = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(row_size, out=offsets[1:])
        out = np.zeros(int(offsets[-1]), dtype=np.uint8)
        at = offsets[:-1].copy()
        for p in pieces:
            present = p["present"] & ok
            if p["null_at"] is not None:
                _put_varints(out, at, p["branch"], np.ones(n, np.int64), ok)
                at += ok
            kind = p["kind"]
            if kind in ("string", "bytes"):
                _put_varints(out, at, p["u"], p["usize"], present)
                at += np.where(present, p["usize"], 0)
                length = np.where(present, p["length"], 0)
                total = int(length.sum())
                if total:
                    dst = np.repeat(at, length) + (np.arange(total) - np.repeat(np.cumsum(length) - length, length))
                    src = np.repeat(p["start"], length) + (np.arange(total) - np.repeat(np.cumsum(length) - length, length))
                    out[dst] = p["src"][src]
                at += length
            elif kind in ("int", "long", "enum"):
                _put_varints(out, at, p["u"], p["usize"], present)
                at += np.where(present, p["usize"], 0)
            else:
                raw = p["raw"]
                width = raw.shape[1]
                rows_at = at[present]
                for j in range(width):
                    out[rows_at + j] = raw[present, j]
                at += np.where(present, width, 0)
        validity = pa.array(ok).buffers()[1]
        return pa.Array.from_buffers(
            pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(out)]
        ).cast(pa.binary())
