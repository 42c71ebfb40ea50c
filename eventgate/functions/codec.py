"""Arrow-batched Spark steps around the Avro codec: the decoding ``mapInArrow`` and the encoding UDF.

Decoding and encoding run on the executors, one Arrow batch per call, with the
schema texts captured in the closure (the contract is pinned once per job).
The package is pickled by value (see ``eventgate/__init__.py``), so executors
need only PySpark, pyarrow and numpy installed.

Decoding is a ``mapInArrow`` step rather than a scalar UDF: a filter on the
decoded payload can then never be pushed below it (Catalyst would otherwise
evaluate the UDF a second time under the pushed filter). It never raises: a
body that does not decode, or a row that must not be decoded (bad header,
other schema id), gets a null payload.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from eventgate.functions import avro
from eventgate.functions.avro_columns import ColumnEncoder, ColumnProgram, arrow_column, decode_binary


_SPARK = {
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def payload_type(reader_json: str) -> T.StructType:
    """Spark type of the decoded payload struct."""
    return T.StructType([T.StructField(n, _SPARK[k]) for n, k in avro.record_columns(reader_json)])


def batch_decoder(reader_json: str, writers: dict[int, str], column: str = "payload"):
    """A ``mapInArrow`` function appending the decoded payload to each batch.

    Each batch must carry ``magic_ok``, ``schema_id`` and ``body``; the output
    drops ``body`` and appends the payload. A row is decoded only when its
    header is well formed and its id is a key of ``writers`` (id -> writer
    schema text); the datum is then resolved to ``reader_json``. Every other
    row, and every body that does not decode, gets a null payload. The
    function never raises on data.
    """
    columns = avro.record_columns(reader_json)
    usable = {}
    for sid, text in writers.items():
        try:
            avro.RecordDecoder(reader_json, text)
        except avro.SchemaError:
            continue
        usable[int(sid)] = text
    cache: dict = {}

    def program(sid: int):
        def build():
            try:
                return ColumnProgram(reader_json, usable[sid])
            except avro.SchemaError:
                return avro.RecordDecoder(reader_json, usable[sid])

        return _cached(cache, sid, build)

    def decode_batches(batches):
        for batch in batches:
            yield _append_payload(batch, column, columns, usable, program)

    return decode_batches


def _append_payload(batch, column, columns, usable, program):
    """Decode one batch: rows grouped by writer id, each group decoded column-wise, then reordered."""
    n = batch.num_rows
    magic = batch.column("magic_ok").fill_null(False).to_numpy(zero_copy_only=False)
    ids = batch.column("schema_id").fill_null(-1).to_numpy(zero_copy_only=False)
    bodies = batch.column("body")
    order, parts, good = [], [], []
    for sid in usable:
        rows = np.nonzero(magic & (ids == sid))[0]
        if len(rows) == 0:
            continue
        subset = bodies.take(pa.array(rows))
        decoder = program(sid)
        if isinstance(decoder, ColumnProgram):
            arrays, ok = decode_binary(subset, decoder)
        else:
            decoded = [decoder.decode(b) for b in subset.to_pylist()]
            arrays = [arrow_column([None if r is None else r[i] for r in decoded], k) for i, (_, k) in enumerate(columns)]
            ok = np.array([r is not None for r in decoded], dtype=bool)
        order.append(rows)
        parts.append(arrays)
        good.append(ok)
    rest = np.setdiff1d(np.arange(n), np.concatenate(order)) if order else np.arange(n)
    order.append(rest)
    parts.append([pa.nulls(len(rest), arrow_column([], k).type) for _, k in columns])
    good.append(np.zeros(len(rest), dtype=bool))
    inverse = np.empty(n, dtype=np.int64)
    inverse[np.concatenate(order)] = np.arange(n)
    back = pa.array(inverse)
    children = [pa.concat_arrays([p[i] for p in parts]).take(back) for i in range(len(columns))]
    valid = np.concatenate(good)[inverse]
    payload = pa.StructArray.from_arrays(children, names=[c for c, _ in columns], mask=pa.array(~valid))
    keep = [i for i, name in enumerate(batch.schema.names) if name != "body"]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in keep] + [payload],
        names=[batch.schema.names[i] for i in keep] + [column],
    )


def _cached(cache: dict, key, build):
    """Per-task memo of codec objects (the closure's dict is fresh in every task)."""
    value = cache.get(key)
    if value is None:
        value = cache[key] = build()
    return value


def encoder(schema_json: str) -> callable:
    """UDF ``struct -> binary`` writing the Avro body of each row.

    The struct holds the contract's fields in schema order, in wire units (enum
    index, epoch days, epoch milliseconds). A row with a null in a required
    field encodes to null. Encoding is column-wise over the Arrow batch; schemas
    the column encoder does not support use the per-row encoder.
    """
    avro.RecordEncoder(schema_json)
    cache: dict = {}

    def build():
        try:
            return ColumnEncoder(schema_json)
        except avro.SchemaError:
            return avro.RecordEncoder(schema_json)

    @arrow_udf("binary")
    def encode_row(rows: pa.Array) -> pa.Array:
        codec = _cached(cache, None, build)
        if isinstance(codec, ColumnEncoder):
            return codec.encode(rows)
        fields = [rows.field(i).to_pylist() for i in range(rows.type.num_fields)]
        valid = rows.is_valid().to_pylist()
        out = []
        for ok, row in zip(valid, zip(*fields)):
            try:
                out.append(codec.encode(row) if ok else None)
            except (ValueError, TypeError, OverflowError, struct.error):
                out.append(None)
        return pa.array(out, pa.binary())

    return encode_row
