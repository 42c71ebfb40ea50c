"""Contract registry operators over a table ``(subject, version, schema_id, schema_json)``.

The registry is a table rather than a service, so every question is answered
for all subjects at once: the latest version per subject, BACKWARD checks of
submitted schemas, admission of candidates as new versions, and an audit of
each subject's history. Schema texts are compared and checked by the Avro
helpers in ``eventgate.functions.avro``, run on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType

from eventgate.functions import avro


@dataclass(frozen=True)
class Contract:
    """One registered schema version of a subject."""

    subject: str
    version: int
    schema_id: int
    schema_json: str


def latest(registry: DataFrame) -> DataFrame:
    """The highest version of each subject, its id and text unchanged."""
    best = F.max_by(F.struct("version", "schema_id", "schema_json"), F.col("version"))
    return registry.groupBy("subject").agg(best.alias("v")).select(
        "subject",
        F.col("v.version").alias("version"),
        F.col("v.schema_id").alias("schema_id"),
        F.col("v.schema_json").alias("schema_json"),
    )


def pin_latest(registry: DataFrame, subject: str) -> Contract:
    """The latest contract of one subject, fetched once when a job starts."""
    row = latest(registry.where(F.col("subject") == subject)).first()
    if row is None:
        raise LookupError(f"no registered version of {subject}")
    return Contract(row.subject, int(row.version), int(row.schema_id), row.schema_json)


def pin(registry: DataFrame, subject: str, version: int | None = None) -> Contract:
    """One registered version of a subject, or the latest when none is named."""
    return pin_latest(registry if version is None else registry.where(F.col("version") == version), subject)


def versions(registry: DataFrame, subject: str) -> list[Contract]:
    """Every registered version of one subject (a registry holds few per subject)."""
    rows = (
        registry.where(F.col("subject") == subject)
        .select("subject", "version", "schema_id", "schema_json")
        .dropDuplicates(["subject", "version"])
        .collect()
    )
    return [Contract(r.subject, int(r.version), int(r.schema_id), r.schema_json) for r in rows]


@pandas_udf(BooleanType())
def backward_compatible(reader: pd.Series, writer: pd.Series) -> pd.Series:
    """Avro BACKWARD test of each (reader, writer) pair; a null writer means a new subject."""
    return pd.Series(
        [
            avro.backward_compatible(r, None if w is None or pd.isna(w) else w)
            for r, w in zip(reader, writer)
        ],
        dtype=bool,
    )


@pandas_udf(BooleanType())
def valid_schema(text: pd.Series) -> pd.Series:
    """True for each text that is a valid Avro schema."""
    return pd.Series([avro.is_valid(t) for t in text], dtype=bool)


@pandas_udf(StringType())
def canonical_json(text: pd.Series) -> pd.Series:
    """Layout- and key-order-independent text of a JSON document; null if not JSON."""
    return pd.Series([avro.canonical_json(t) for t in text], dtype=object)


def check_candidates(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """BACKWARD check of each candidate against its subject's latest registered version."""
    head = latest(registry).select(
        "subject", F.col("version").alias("latest_version"), F.col("schema_json").alias("latest_json")
    )
    return candidates.join(head, "subject", "left").select(
        "candidate_id",
        "subject",
        "latest_version",
        backward_compatible(F.col("schema_json"), F.col("latest_json")).alias("compatible"),
    )


def audit_history(registry: DataFrame) -> DataFrame:
    """Each version checked as reader against the next lower version of its subject as writer."""
    versions_df = registry.select("subject", "version", "schema_json").dropDuplicates(["subject", "version"])
    w = Window.partitionBy("subject").orderBy("version")
    paired = versions_df.select(
        "subject",
        "version",
        "schema_json",
        F.lag("version").over(w).alias("previous_version"),
        F.lag("schema_json").over(w).alias("previous_json"),
    ).where(F.col("previous_version").isNotNull())
    return paired.select(
        "subject",
        "version",
        "previous_version",
        backward_compatible(F.col("schema_json"), F.col("previous_json")).alias("compatible"),
    )


_ADMIT_SCHEMA = (
    "candidate_id string, subject string, outcome string, version int, "
    "existing_id bigint, canonical string, ord_ts timestamp"
)


def _admit_subject(rows: pd.DataFrame) -> pd.DataFrame:
    """Fold one subject's history and candidates in submission order."""
    history = rows[rows["kind"] == "version"].sort_values("version")
    cands = rows[rows["kind"] == "candidate"]
    cands = cands.assign(number=cands["candidate_id"].map(int)).sort_values(["submitted_at", "number"])
    known = [  # (version, schema_id or None, canonical text, schema text)
        (int(r.version), int(r.schema_id), avro.canonical_json(r.schema_json), r.schema_json)
        for r in history.itertuples()
    ]
    out = []
    for c in cands.itertuples():
        canon = avro.canonical_json(c.schema_json)
        row = {
            "candidate_id": c.candidate_id,
            "subject": c.subject,
            "version": None,
            "existing_id": None,
            "canonical": canon,
            "ord_ts": c.submitted_at,
        }
        if not avro.is_valid(c.schema_json):
            row["outcome"] = "invalid"
        else:
            same = [k for k in known if k[2] == canon]
            if same:
                top = max(same, key=lambda k: k[0])
                row.update(outcome="exists", version=top[0], existing_id=top[1])
            else:
                head = max(known, key=lambda k: k[0]) if known else None
                if head is not None and not avro.backward_compatible(c.schema_json, head[3]):
                    row["outcome"] = "incompatible"
                else:
                    version = head[0] + 1 if head else 1
                    row.update(outcome="registered", version=version)
                    known.append((version, None, canon, c.schema_json))
        out.append(row)
    return pd.DataFrame(out, columns=[f.split(" ")[0] for f in _ADMIT_SCHEMA.split(", ")])


def admit(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Registration outcome of each candidate: registered, exists, incompatible or invalid.

    Candidates of a subject are folded in ``(submitted_at, candidate_id)`` order
    against the registry so far, one subject per group. Ids are then assigned
    across subjects: a schema equal to one already registered anywhere reuses
    its id; other new schemas take ``max(schema_id) + 1, + 2, ...`` in
    submission order.
    """
    reg = registry.select(
        "subject",
        F.lit("version").alias("kind"),
        F.col("version").cast("int").alias("version"),
        F.col("schema_id").cast("bigint").alias("schema_id"),
        "schema_json",
        F.lit(None).cast("string").alias("candidate_id"),
        F.lit(None).cast("timestamp").alias("submitted_at"),
    ).dropDuplicates(["subject", "version"])
    cand = candidates.select(
        "subject",
        F.lit("candidate").alias("kind"),
        F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("bigint").alias("schema_id"),
        "schema_json",
        F.col("candidate_id").cast("string").alias("candidate_id"),  # pandas would turn a nullable long into a float
        F.col("submitted_at").cast("timestamp").alias("submitted_at"),
    )
    folded = reg.unionByName(cand).groupBy("subject").applyInPandas(_admit_subject, _ADMIT_SCHEMA).withColumn(
        "candidate_id", F.col("candidate_id").cast("bigint")
    )

    known_ids = (
        registry.select(canonical_json(F.col("schema_json")).alias("canonical"), "schema_id")
        .groupBy("canonical")
        .agg(F.min("schema_id").alias("known_id"))
    )
    max_id = registry.agg(F.max("schema_id")).first()[0] or 0
    registered = folded.where(F.col("outcome") == "registered").join(known_ids, "canonical", "left")
    fresh = (
        registered.where(F.col("known_id").isNull())
        .groupBy("canonical")
        .agg(F.min(F.struct("ord_ts", "candidate_id")).alias("first"))
        .select("canonical", (F.lit(max_id) + F.dense_rank().over(Window.orderBy("first"))).alias("new_id"))
    )
    id_of_text = known_ids.join(fresh, "canonical", "full").select(
        "canonical", F.coalesce("known_id", "new_id").alias("text_id")
    )
    return folded.join(id_of_text, "canonical", "left").select(
        "candidate_id",
        "subject",
        "outcome",
        F.col("version").cast("int").alias("version"),
        F.when(F.col("outcome") == "registered", F.col("text_id"))
        .when(F.col("outcome") == "exists", F.coalesce("existing_id", "text_id"))
        .cast("bigint")
        .alias("schema_id"),
    )


def admitted_versions(outcomes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Registry rows for the registered candidates, ready to append to the contract table."""
    return (
        outcomes.where(F.col("outcome") == "registered")
        .join(candidates.select("candidate_id", "schema_json", "submitted_at"), "candidate_id")
        .select(
            "subject",
            "version",
            "schema_id",
            "schema_json",
            F.col("submitted_at").alias("registered_at"),
        )
    )
