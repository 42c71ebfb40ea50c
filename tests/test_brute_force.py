"""Decode-based jobs against a plain-Python pass over the same Parquet files."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eventgate.functions import avro
from eventgate.plans import checks, loads, progress

SUBJECT = "claims.events-value"
AS_OF = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
STATUSES = {"SUBMITTED", "APPROVED", "DENIED", "PENDING_REVIEW"}
CODE = re.compile(r"[A-Z][0-9]{2}(\.[0-9A-Z]{1,4})?")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def brute(data_dir):
    """Per topic row: (partition, offset, errors, payload) computed without Spark."""
    versions = pq.read_table(f"{data_dir}/schema_versions.parquet").to_pylist()
    mine = [v for v in versions if v["subject"] == SUBJECT]
    latest = max(mine, key=lambda v: v["version"])
    decoder = avro.RecordDecoder(latest["schema_json"])
    fields = [name for name, _ in avro.record_columns(latest["schema_json"])]
    out = []
    for r in pq.read_table(f"{data_dir}/claim_frames.parquet").to_pylist():
        v = r["value"]
        payload = None
        if v is None or len(v) <= 5 or v[0] != 0:
            errors = ["bad_magic_byte"]
        elif int.from_bytes(v[1:5], "big") != latest["schema_id"]:
            errors = ["schema_id_mismatch"]
        else:
            row = decoder.decode(v[5:])
            if row is None:
                errors = ["avro_decode_failed"]
            else:
                payload = dict(zip(fields, row))
                errors = rule_codes(payload)
        out.append((r["partition"], r["offset"], errors, payload))
    return out


def rule_codes(p):
    codes = []
    for f in ("claim_event_id", "claim_id", "member_id", "provider_id"):
        if p[f] is None or not p[f].strip(" "):
            codes.append(f"missing_{f}")
    if p["claim_status"] not in STATUSES:
        codes.append("invalid_claim_status")
    a = p["claim_amount"]
    if a is None or math.isnan(a) or not (0 < a <= 1_000_000):
        codes.append("invalid_claim_amount")
    if p["diagnosis_code"] is None or CODE.fullmatch(p["diagnosis_code"]) is None:
        codes.append("invalid_diagnosis_code")
    if p["service_date"] is None or p["service_date"] > (AS_OF.date() - dt.date(1970, 1, 1)).days:
        codes.append("service_date_in_future")
    if p["event_ts"] is None or p["event_ts"] // 1_000_000 > int(AS_OF.timestamp()) + 300:
        codes.append("event_ts_in_future")
    return codes


def test_error_union(spark, data_dir, brute):
    got = Counter((r.kafka_partition, r.kafka_offset, tuple(r.errors)) for r in checks.error_union(spark, data_dir).collect())
    assert got == Counter((p, o, tuple(e)) for p, o, e, _ in brute)


def first_per_id(brute):
    best = {}
    for p, o, e, payload in brute:
        if not e:
            key = payload["claim_event_id"]
            if key not in best or (p, o) < best[key][:2]:
                best[key] = (p, o, payload)
    return best


def test_batch_dedupe_and_status_totals(spark, data_dir, brute):
    best = first_per_id(brute)
    got = {r.claim_event_id: (r.kafka_partition, r.kafka_offset) for r in loads.batch_dedupe(spark, data_dir).collect()}
    assert got == {k: v[:2] for k, v in best.items()}
    totals = defaultdict(lambda: [0, 0.0])
    for _, _, payload in best.values():
        totals[payload["claim_status"]][0] += 1
        totals[payload["claim_status"]][1] += payload["claim_amount"]
    by_status = {r.claim_status: (r.claims, r.total_amount) for r in loads.valid_claims_by_status(spark, data_dir).collect()}
    assert by_status.keys() == totals.keys()
    for status, (n, amount) in totals.items():
        assert by_status[status][0] == n and abs(by_status[status][1] - round(amount, 2)) < 0.006


@pytest.mark.parametrize("horizon", [None, 3])
def test_rows_to_insert(spark, data_dir, brute, horizon):
    cutoff = dt.datetime(2026, 2, 28)
    held = set()
    for r in pq.read_table(f"{data_dir}/claim_events.parquet", columns=["claim_event_id", "event_ts"]).to_pylist():
        if r["claim_event_id"] is None:
            continue
        if horizon is None or (r["event_ts"] is not None and r["event_ts"].replace(tzinfo=None) >= cutoff):
            held.add(r["claim_event_id"])
    want = {k for k in first_per_id(brute) if k not in held}
    got = [r.claim_event_id for r in loads.rows_to_insert(spark, data_dir, horizon).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_progress_summary(spark, data_dir):
    logs = defaultdict(list)
    names = set()
    for r in pq.read_table(f"{data_dir}/progress_lines.parquet").to_pylist():
        names.add(r["log_name"])
        if not r["line"].strip():
            continue
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(obj, dict):
            logs[r["log_name"]].append(obj)
    want = {}
    for name in names:
        batches = logs[name]
        rows = [b.get("num_input_rows") or 0 for b in batches]
        busy = [b for b, n in zip(batches, rows) if n > 0]
        rates = sorted(
            b["processed_rows_per_sec"] for b in busy
            if isinstance(b.get("processed_rows_per_sec"), (int, float)) and math.isfinite(b["processed_rows_per_sec"])
            and b["processed_rows_per_sec"] != 0
        )
        m = len(rates)
        median = (rates[(m - 1) // 2] + rates[m // 2]) / 2 if m else None
        p90 = None
        if m >= 2:
            j = min(max((9 * (m + 1)) // 10, 1), m - 1)
            d = 9 * (m + 1) - 10 * j
            p90 = (rates[j - 1] * (10 - d) + rates[j] * d) / 10
        total = sum(n for n in rows if n > 0) if busy else None
        want[name] = (len(batches), len(busy), total, median, rates[-1] if m else None, p90)
    got = {r.log_name: r for r in progress.progress_summary(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for name, (b, busy, total, median, top, p90) in want.items():
        r = got[name]
        assert (r.batches, r.busy_batches, r.total_rows) == (b, busy, total)
        for value, expect in ((r.median, median), (r.max, top), (r.p90, p90)):
            assert (value is None and expect is None) or abs(value - expect) <= 0.05 + 1e-9


def test_multi_version_decode_and_ingest(spark, data_dir):
    versions = [v for v in pq.read_table(f"{data_dir}/schema_versions.parquet").to_pylist() if v["subject"] == SUBJECT]
    latest = max(versions, key=lambda v: v["version"])
    by_id = {v["schema_id"]: v for v in versions}
    fields = [name for name, _ in avro.record_columns(latest["schema_json"])]
    decoded, valid = Counter(), {}
    for r in pq.read_table(f"{data_dir}/claim_frames.parquet").to_pylist():
        v = r["value"]
        if v is None or len(v) <= 5 or v[0] != 0:
            continue
        writer = by_id.get(int.from_bytes(v[1:5], "big"))
        if writer is None:
            continue
        row = avro.RecordDecoder(latest["schema_json"], writer["schema_json"]).decode(v[5:])
        if row is None:
            continue
        decoded[(r["partition"], r["offset"], writer["version"])] += 1
        payload = dict(zip(fields, row))
        if not rule_codes(payload):
            key = payload["claim_event_id"]
            if key not in valid or (r["partition"], r["offset"]) < valid[key]:
                valid[key] = (r["partition"], r["offset"])
    got = Counter((r.kafka_partition, r.kafka_offset, r.version) for r in checks.multi_version_decode(spark, data_dir).collect())
    assert got == decoded
    cutoff = dt.datetime(2026, 2, 28)
    held = {
        r["claim_event_id"]
        for r in pq.read_table(f"{data_dir}/claim_events.parquet", columns=["claim_event_id", "event_ts"]).to_pylist()
        if r["claim_event_id"] is not None and r["event_ts"] is not None and r["event_ts"].replace(tzinfo=None) >= cutoff
    }
    want = {k: pos for k, pos in valid.items() if k not in held}
    inserted = {r.claim_event_id: (r.kafka_partition, r.kafka_offset) for r in loads.multi_version_ingest(spark, data_dir).collect()}
    assert inserted == want


def _multi_version_payload(value, latest, by_id, fields):
    if value is None or len(value) <= 5 or value[0] != 0:
        return None
    writer = by_id.get(int.from_bytes(value[1:5], "big"))
    if writer is None:
        return None
    row = avro.RecordDecoder(latest["schema_json"], writer["schema_json"]).decode(value[5:])
    return None if row is None else dict(zip(fields, row))


def test_dlq_replay_ingest(spark, data_dir):
    import base64

    from eventgate.plans import deadletters

    versions = [v for v in pq.read_table(f"{data_dir}/schema_versions.parquet").to_pylist() if v["subject"] == SUBJECT]
    latest = max(versions, key=lambda v: v["version"])
    by_id = {v["schema_id"]: v for v in versions}
    fields = [name for name, _ in avro.record_columns(latest["schema_json"])]
    best = {}
    for r in pq.read_table(f"{data_dir}/dead_letter_records.parquet").to_pylist():
        try:
            rec = json.loads(r["value"].decode())
        except ValueError:
            continue
        if not isinstance(rec, dict) or rec.get("raw_value_b64") is None:
            continue
        try:
            value = base64.b64decode(rec["raw_value_b64"].replace("\r", "").replace("\n", ""), validate=True)
        except ValueError:
            continue
        payload = _multi_version_payload(value, latest, by_id, fields)
        if payload is None or rule_codes(payload):
            continue
        pos = (rec.get("kafka_partition"), rec.get("kafka_offset"))
        key = payload["claim_event_id"]
        if key not in best or pos < best[key]:
            best[key] = pos
    held = {
        r["claim_event_id"]
        for r in pq.read_table(f"{data_dir}/claim_events.parquet", columns=["claim_event_id"]).to_pylist()
        if r["claim_event_id"] is not None
    }
    want = {k: pos for k, pos in best.items() if k not in held}
    got = {r.claim_event_id: (r.kafka_partition, r.kafka_offset) for r in deadletters.dlq_replay_ingest(spark, data_dir).collect()}
    assert got == want


def test_table_rule_audit(spark, data_dir):
    from eventgate.plans import tables

    want = Counter()
    for r in pq.read_table(f"{data_dir}/claim_events.parquet").to_pylist():
        row = dict(r)
        row["service_date"] = None if r["service_date"] is None else (r["service_date"] - dt.date(1970, 1, 1)).days
        ts = r["event_ts"]
        row["event_ts"] = None if ts is None else int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        codes = rule_codes(row)
        if codes:
            want[(r["kafka_partition"], r["kafka_offset"], r["commit_id"], tuple(codes))] += 1
    got = Counter(
        (r.kafka_partition, r.kafka_offset, r.commit_id, tuple(r.rule_errors))
        for r in tables.table_rule_audit(spark, data_dir).collect()
    )
    assert got == want
