"""Frame operators: split the wire frame, decode the body, and name what went wrong.

Input is a topic read with Kafka's column names (``value``, ``partition``,
``offset``, ...). Everything except the Avro body decoding is a native
expression; decoding is one ``mapInArrow`` step that decodes only rows whose
header and schema id are right, so corrupt or foreign frames never reach it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.functions import avro, codec, frames, rules as R
from eventgate.operators.contracts import Contract

BAD_MAGIC_BYTE = "bad_magic_byte"
SCHEMA_ID_MISMATCH = "schema_id_mismatch"
AVRO_DECODE_FAILED = "avro_decode_failed"


def check_frames(topic: DataFrame) -> DataFrame:
    """Raw bytes and position of each row, and whether it starts with a well-formed header."""
    return topic.select(
        F.col("value").alias("raw_value"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        frames.magic_ok(F.col("value")).alias("magic_ok"),
    )


def split_frames(topic: DataFrame) -> DataFrame:
    """Position, ``magic_ok``, the unsigned 32-bit schema id and the Avro body of each row."""
    value = F.col("value")
    return topic.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        frames.magic_ok(value).alias("magic_ok"),
        frames.schema_id(value).alias("schema_id"),
        frames.body(value).alias("body"),
    )


def _framed(topic: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    value = F.col("value")
    return topic.select(
        *[F.col(c) for c in keep],
        value.alias("raw_value"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        frames.magic_ok(value).alias("magic_ok"),
        frames.schema_id(value).alias("schema_id"),
        frames.body(value).alias("body"),
    )


def envelope_error(accepted_ids: Column) -> Column:
    """At most one envelope code: bad header, else unexpected id, else undecodable body."""
    return (
        F.when(~F.col("magic_ok"), F.lit(BAD_MAGIC_BYTE))
        .when(~F.coalesce(accepted_ids, F.lit(False)), F.lit(SCHEMA_ID_MISMATCH))
        .when(F.col("payload").isNull(), F.lit(AVRO_DECODE_FAILED))
    )


def decode_frames(
    topic: DataFrame,
    contract: Contract,
    writers: Sequence[Contract] | None = None,
    keep: Sequence[str] = (),
    codec_name: str = "arrow",
) -> DataFrame:
    """Split and decode every row; add ``payload`` and ``envelope_error``.

    With ``writers`` (the registered versions of the subject), each frame is
    decoded under its own version and resolved to ``contract``; otherwise only
    the pinned id is accepted and every other id is a mismatch.

    ``codec_name="spark-avro"`` decodes with Spark's ``from_avro`` where the
    spark-avro package is installed; the default ``"arrow"`` needs no package.
    """
    framed = _framed(topic, keep)
    if writers is None:
        by_id = {contract.schema_id: contract.schema_json}
    else:
        by_id = {w.schema_id: w.schema_json for w in writers}
    accepted = F.col("schema_id").isin(list(by_id))
    if codec_name == "spark-avro":
        decoded = framed.withColumn("payload", _from_avro_payload(contract, by_id)).drop("body")
        return decoded.withColumn("envelope_error", envelope_error(accepted))
    payload = T.StructField("payload", codec.payload_type(contract.schema_json))
    schema = T.StructType([f for f in framed.schema.fields if f.name != "body"] + [payload])
    decoded = framed.mapInArrow(codec.batch_decoder(contract.schema_json, by_id), schema)
    return decoded.withColumn("envelope_error", envelope_error(accepted))


def _from_avro_payload(contract: Contract, by_id: dict[int, str]) -> Column:
    """Payload through ``from_avro``: one decode per writer id, resolved to the contract as reader.

    Permissive mode turns a corrupt body into a struct of nulls; a struct whose
    required fields are all null is therefore treated as a failed decode.
    """
    from pyspark.sql.avro.functions import from_avro

    reader = contract.schema_json
    options = {"mode": "PERMISSIVE", "avroSchema": reader}
    required = [f["name"] for f in avro.parse(reader)["fields"] if f["type"]["type"] != "union"]
    decoded = None
    for sid, writer in by_id.items():
        body = F.when(F.col("magic_ok") & (F.col("schema_id") == F.lit(sid)), F.col("body"))
        one = from_avro(body, writer, options)
        decoded = one if decoded is None else F.coalesce(decoded, one)
    if not required:
        return decoded
    all_null = F.lit(True)
    for name in required:
        all_null = all_null & decoded.getField(name).isNull()
    return F.when(~all_null, decoded)



def payload_field(name: str) -> Column:
    """A field of the decoded payload."""
    return F.col("payload").getField(name)


def validate_payload(decoded: DataFrame, rules: Sequence[R.Rule], as_of: dt.datetime | str) -> DataFrame:
    """Add ``rule_errors``: failed codes in rule order; empty for a null payload."""
    codes = R.rule_errors(rules, payload_field, as_of)
    return decoded.withColumn(
        "rule_errors",
        F.when(F.col("payload").isNull(), F.array().cast("array<string>")).otherwise(codes),
    )


def union_errors(validated: DataFrame) -> DataFrame:
    """Add ``errors``: the envelope code, then the rule codes; an empty array means valid."""
    envelope = F.when(
        F.col("envelope_error").isNotNull(), F.array(F.col("envelope_error"))
    ).otherwise(F.array().cast("array<string>"))
    return validated.withColumn("errors", F.concat(envelope, F.col("rule_errors")))


def check_topic(
    topic: DataFrame,
    contract: Contract,
    rules: Sequence[R.Rule],
    as_of: dt.datetime | str,
    writers: Sequence[Contract] | None = None,
    keep: Sequence[str] = ("topic",),
) -> DataFrame:
    """Decode, validate and combine the error codes of every topic row."""
    return union_errors(validate_payload(decode_frames(topic, contract, writers, keep), rules, as_of))


def encode_records(
    records: DataFrame,
    contract: Contract,
    wire_values: Sequence[Column],
) -> Column:
    """Framed Avro value of each row: header with the contract's id, then the body.

    ``wire_values`` are the contract's fields in schema order, already in wire
    units. Rows the contract cannot hold encode to null.
    """
    encode = codec.encoder(contract.schema_json)
    body = encode(F.struct(*wire_values))
    return F.when(body.isNotNull(), frames.frame(F.lit(contract.schema_id), body))
