"""Column builders for the wire frame: one zero byte, a 4-byte big-endian schema id, the body.

All three are native Catalyst expressions, so they stay inside whole-stage
code generation and never fail on odd bytes: a null, empty, short or
foreign value just yields ``magic_ok = false`` and null id and body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAGIC = bytearray(b"\x00")


def magic_ok(value: Column) -> Column:
    """True when the value has a body after a 5-byte header that starts with 0x00; never null."""
    return F.coalesce(
        (F.length(value) > HEADER_BYTES) & (F.substring(value, 1, 1) == F.lit(MAGIC)),
        F.lit(False),
    )


def schema_id(value: Column) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer, null unless the header is well formed."""
    return F.when(magic_ok(value), F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))


def body(value: Column) -> Column:
    """Everything after the header, null unless the header is well formed."""
    return F.when(magic_ok(value), value.substr(F.lit(HEADER_BYTES + 1), F.length(value) - HEADER_BYTES))


def frame(schema_id_value: Column, avro_body: Column) -> Column:
    """Prefix an Avro body with the zero byte and the 4-byte big-endian schema id."""
    header = F.unhex(F.lpad(F.hex(schema_id_value.cast("bigint")), 8, "0"))
    return F.concat(F.lit(MAGIC), header, avro_body)
