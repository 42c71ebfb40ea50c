"""Progress summaries: idle batches, median, max, the exclusive p90 and odd lines."""

import json

from eventgate.operators import progress


def lines(spark, pairs, extra=()):
    rows = [("log", json.dumps({"batch_id": i, "num_input_rows": n, "processed_rows_per_sec": r})) for i, (n, r) in enumerate(pairs)]
    rows += [("log", t) for t in extra]
    return spark.createDataFrame(rows, "log_name string, line string")


def summary(spark, pairs, extra=()):
    [row] = progress.summary(progress.parse_lines(lines(spark, pairs, extra))).collect()
    return row


def test_idle_and_busy_batches(spark):
    row = summary(spark, [(70, 820), (0, 0), (0, 0), (35, 350), (0, 9)])
    assert (row.batches, row.busy_batches, row.total_rows) == (5, 2, 105)
    assert (row.median, row.max, row.p90) == (585.0, 820.0, 1149.0)


def test_median_max_and_p90_above_max(spark):
    row = summary(spark, [(3, 12), (8, 48), (1, 20), (6, 31)])
    assert (row.median, row.max, row.p90) == (25.5, 48.0, 56.5)


def test_only_idle_batches(spark):
    row = summary(spark, [(0, 5), (0, 0)])
    assert (row.batches, row.busy_batches, row.total_rows, row.median, row.p90) == (2, 0, None, None, None)


def test_blank_cut_and_non_finite_lines(spark):
    # Blank, cut-off and non-finite progress lines, made up for the test.
    extra = ["", "   ", '{"batch_id": 9, "num_input_rows": 5', '{"num_input_rows": 7, "processed_rows_per_sec": NaN}',
             '{"num_input_rows": 3, "processed_rows_per_sec": Infinity}', "{}", '\t{"num_input_rows": 1}', "[1, 2]"]
    row = summary(spark, [(10, 100)], extra)
    assert (row.batches, row.busy_batches, row.total_rows) == (5, 4, 21)
    assert (row.median, row.max, row.p90) == (100.0, 100.0, None)


def test_odd_lines(spark):
    lines = [
        '{"num_input_rows": 5, "processed_rows_per_sec": 2.5, "duration_ms": 7}',
        '{"num_input_rows": 5, "processed_rows_per_sec": "12.5"}',
        '{"num_input_rows": 5, "processed_rows_per_sec": NaN, "input_rows_per_sec": -Infinity}',
        '{"num_input_rows": 5} junk',
        " ",
    ]
    rows = progress.parse_lines(spark.createDataFrame([("a", x) for x in lines], "log_name string, line string"))
    assert [(r.num_input_rows, r.rate) for r in rows.collect()] == [(5, 2.5), (5, None), (5, None)]


def test_repeated_names_and_odd_durations(spark):
    lines = [
        '{"num_input_rows": 1, "num_input_rows": 5, "duration_ms": {"triggerExecution": 10, "addBatch": 4, "addBatch": 8}}',
        '{"num_input_rows": 2, "duration_ms": {"triggerExecution": 30, "addBatch": 1.5, "walCommit": "9", "x": null, "y": true}}',
        '{"num_input_rows": 0, "duration_ms": {"triggerExecution": 99}}',
        '{"num_input_rows": 3, "duration_ms": [1]}',
        '{"num_input_rows": 3} {"num_input_rows": 3}',
    ]
    batches = progress.parse_lines(spark.createDataFrame([("log", line) for line in lines], "log_name string, line string"))
    counts = progress.batch_counts(batches).first()
    assert (counts.batches, counts.busy_batches, counts.total_rows) == (4, 3, 10)
    got = {r.phase: (r.batches, r.total_ms, r.p95_ms, r.share) for r in progress.phases(batches).collect()}
    assert got == {"triggerExecution": (2, 40, 30, 1.0), "addBatch": (1, 8, 8, 0.2)}
