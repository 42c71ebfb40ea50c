"""The nine claim rules on small payload rows: boundaries, nulls and code order."""

import datetime as dt

from pyspark.sql.types import IntegerType, StructField, StructType

from eventgate import claims
from eventgate.operators import frames

NOW = dt.datetime(2025, 11, 20, 7, 45, 0, tzinfo=dt.timezone.utc)
# A claim made up for the test; it passes every rule.
GOOD = dict(
    claim_event_id="a7-000318",
    claim_id="C-77",
    member_id="M-204",
    provider_id="P-9",
    claim_status=claims.STATUSES[-1],
    claim_amount=48.2,
    diagnosis_code="K21.0",
    service_date=dt.date(2025, 11, 17),
    event_ts=NOW - dt.timedelta(hours=2),
)
SCHEMA = StructType([StructField("i", IntegerType()), StructField("payload", claims.EVENT_SCHEMA)])


def codes(spark, overrides_list):
    rows = [(i, {**GOOD, **o} if o is not None else None) for i, o in enumerate(overrides_list)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = frames.validate_payload(df, claims.RULES, NOW).orderBy("i").select("rule_errors").collect()
    return [r.rule_errors for r in out]


CASES = [
    # (field, value, passes)
    *[(f, v, False) for f in ("claim_event_id", "claim_id", "member_id", "provider_id") for v in (None, "", "   ")],
    ("claim_event_id", "\t", True),  # only U+0020 spaces are trimmed
    ("member_id", " ", True),
    *[("claim_status", v, True) for v in claims.STATUSES],
    *[("claim_status", v, False) for v in (claims.STATUSES[0].lower(), claims.STATUSES[0] + " ", "SHIPPED", "", None)],
    *[("claim_amount", v, True) for v in (5e-324, 0.07, 431.2, 1e6)],
    *[("claim_amount", v, False) for v in (0.0, -0.0, -812.0, 1000000.5, 2e6, float("nan"), float("inf"), float("-inf"), None)],
    *[("diagnosis_code", v, True) for v in ("R51", "M54.5", "L40.52", "S93.401D")],
    *[("diagnosis_code", v, False) for v in ("R5", "R51.", "R51.23456", "r51", "51.9", "back pain", "R51 ", "R51\n", "\uff3251", "", None)],
    ("service_date", NOW.date(), True),
    ("service_date", dt.date(1931, 5, 2), True),
    ("service_date", NOW.date() + dt.timedelta(days=1), False),
    ("service_date", None, False),
    *[("event_ts", NOW + dt.timedelta(seconds=s), s < 301) for s in (-3e6, 299, 300.9, 301, 3600)],
    ("event_ts", None, False),
]


def code_for(field):
    return next(r.code for r in claims.RULES if r.field == field)


def test_each_case_trips_only_its_rule(spark):
    got = codes(spark, [{field: value} for field, value, _ in CASES])
    for (field, value, passes), errors in zip(CASES, got):
        assert errors == ([] if passes else [code_for(field)]), (field, value, errors)


def test_three_faults_in_rule_order(spark):
    [errors] = codes(spark, [{"claim_id": "", "claim_amount": -1.0, "diagnosis_code": "x"}])
    assert errors == ["missing_claim_id", "invalid_claim_amount", "invalid_diagnosis_code"]


def test_all_null_record_gets_all_nine_and_null_payload_none(spark):
    all_null = {k: None for k in GOOD}
    assert codes(spark, [all_null, None]) == [claims.RULE_CODES, []]
