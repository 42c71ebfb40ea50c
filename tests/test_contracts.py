"""Contract registry operators on a small registry built by the test."""

import datetime as dt
import json

from eventgate.functions import avro
from eventgate.operators import contracts

T0 = dt.datetime(2026, 1, 1)


def rec(*fields):
    return json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t, **kw} for n, t, kw in fields]})


A1 = rec(("a", "string", {}))
A2 = rec(("a", "string", {}), ("b", ["null", "string"], {"default": None}))
A_BREAK = rec(("a", "long", {}))
A2_SPACED = json.dumps(json.loads(A2), indent=3)


def registry(spark):
    rows = [("s", 1, 1, A1, T0), ("s", 3, 5, A2, T0), ("other", 1, 2, A1, T0)]
    return spark.createDataFrame(rows, "subject string, version int, schema_id bigint, schema_json string, registered_at timestamp")


def candidates(spark, rows):
    return spark.createDataFrame(
        [(i, s, t, T0 + dt.timedelta(minutes=m)) for i, s, t, m in rows],
        "candidate_id bigint, subject string, schema_json string, submitted_at timestamp",
    )


def test_latest_handles_gaps(spark):
    got = {r.subject: (r.version, r.schema_id) for r in contracts.latest(registry(spark)).collect()}
    assert got == {"s": (3, 5), "other": (1, 2)}


def test_compat_against_latest_only(spark):
    cands = candidates(spark, [(1, "s", A1, 0), (2, "s", A_BREAK, 1), (3, "new", A_BREAK, 2), (4, "s", "{", 3)])
    got = {r.candidate_id: (r.latest_version, r.compatible) for r in contracts.check_candidates(cands, registry(spark)).collect()}
    assert got == {1: (3, True), 2: (3, False), 3: (None, True), 4: (3, False)}


def test_admit_in_order_with_reuse_and_new_ids(spark):
    a3 = rec(("a", "string", {}), ("b", ["null", "string"], {"default": None}), ("c", "int", {"default": 0}))
    cands = candidates(
        spark,
        [
            (10, "s", A2_SPACED, 0),  # same as version 3 -> exists
            (11, "s", a3, 1),  # compatible -> version 4, new id 6
            (12, "s", A_BREAK, 2),  # incompatible with version 4
            (13, "new", A1, 3),  # new subject, same text as id 1 -> reuse id 1
            (14, "new", a3, 4),  # compatible with A1? adds defaulted fields -> version 2, id of a3 = 6
            (15, "s", "{", 5),  # invalid
            (16, "s", a3, 6),  # now exists as version 4
        ],
    )
    got = {r.candidate_id: (r.outcome, r.version, r.schema_id) for r in contracts.admit(cands, registry(spark)).collect()}
    assert got == {
        10: ("exists", 3, 5),
        11: ("registered", 4, 6),
        12: ("incompatible", None, None),
        13: ("registered", 1, 1),
        14: ("registered", 2, 6),
        15: ("invalid", None, None),
        16: ("exists", 4, 6),
    }


def test_history_audit(spark):
    rows = [("s", 1, 1, A1, T0), ("s", 2, 2, A_BREAK, T0), ("s", 4, 3, A1, T0)]
    reg = spark.createDataFrame(rows, "subject string, version int, schema_id bigint, schema_json string, registered_at timestamp")
    got = {(r.version, r.previous_version): r.compatible for r in contracts.audit_history(reg).collect()}
    assert got == {(2, 1): False, (4, 2): False}


def test_names_are_defined_once_and_recursive_records_compare():
    twice = '{"type":"record","name":"R","fields":[{"name":"a","type":{"type":"enum","name":"E","symbols":["X"]}},{"name":"b","type":{"type":"enum","name":"E","symbols":["X"]}}]}'
    tree = '{"type":"record","name":"T","fields":[{"name":"next","type":["null","T"]},{"name":"n","type":"int"}]}'
    assert not avro.is_valid(twice)
    assert avro.backward_compatible(tree.replace('"int"', '"long"'), tree)
    assert not avro.backward_compatible(tree, tree.replace('"int"', '"long"'))
