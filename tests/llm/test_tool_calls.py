import json
import random

from eventgate.llm import tool_calls

PARAMETERS = [
    ("find", "text", "string", True), ("find", "limit", "number", False), ("sum", "of", "array", True), ("stop", None, None, None),
    ("book", "who", "object", True), ("book", "who.name", "string", True), ("book", "who.age", "number", False),
    ("book", "rooms", "array", False), ("book", "rooms[]", "object", False), ("book", "rooms[].beds", "number", True), ("book", '"a.b"', "string", False), ("book", "free", "object", False),
]


def lines(spark, turns, calls, results):
    """``calls`` are (conv_id, turn, place, call_id, tool, arguments, needs)."""
    frame = tool_calls.chat_lines(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, line int"),
        spark.createDataFrame([(*c, 0) for c in calls], "conv_id long, turn long, place int, call_id string, tool string, arguments string, needs array<string>, text int"),
        spark.createDataFrame(results, "conv_id long, call_id string, text string, turn int"),
        spark.createDataFrame(PARAMETERS, "tool string, parameter string, type string, required boolean"),
    )
    assert frame.columns == ["conv_id", "turn", "step", "place", "kind", "line", "problems"]
    return frame.orderBy("conv_id", "turn", "step", "place", "kind", "line").collect()


# Made-up turns, calls and results for the tests below.
def test_calls_and_results_in_order(spark):
    turns = [(1, 1, "assistant", "done", 0), (1, 0, "user", 'say "é"', 0)]
    calls = [(1, 0, 0, "b", "sum", '{"of": [2, 1]}', ["a"]), (1, 0, 1, "a", "find", '{ "text":"x", "limit": 2.50}', None)]
    results = [(1, "a", "later", 9), (1, "b", "3", 0), (1, "a", "found", 9)]
    assert [tuple(r) for r in lines(spark, turns, calls, results)] == [
        (1, 0, 0, 0, 0, '{"role":"user","text":"say \\"é\\""}', []),
        (1, 0, 1, 1, 1, '{"arguments":{"limit":2.5,"text":"x"},"call_id":"a","role":"call","tool":"find"}', []),
        (1, 0, 1, 1, 2, '{"call_id":"a","role":"result","text":"found"}', []),
        (1, 0, 1, 1, 2, '{"call_id":"a","role":"result","text":"later"}', []),
        (1, 0, 2, 0, 1, '{"arguments":{"of":[2,1]},"call_id":"b","role":"call","tool":"sum"}', []),
        (1, 0, 2, 0, 2, '{"call_id":"b","role":"result","text":"3"}', []),
        (1, 1, 0, 0, 0, '{"role":"assistant","text":"done"}', []),
    ]


def test_arguments_against_schemas(spark):
    cases = [
        ("find", '{"text": 1, "more": 2}', ["mistyped text", "unknown more"]), ("find", "{}", ["missing text"]), ("find", '{"text": "x", "limit": null}', []),
        ("find", "[1]", ["arguments are no object"]), ("find", "not json", ["arguments are no object"]), ("find", '{"text": "x", "text": "y"}', ["arguments are no object"]),
        ("other", '{"x": 1}', ["unknown tool"]), (None, None, ["arguments are no object", "unknown tool"]), ("sum", '{"of": null}', ["missing of"]),
        ("stop", "{}", []), ("stop", '{"now": true}', ["unknown now"]),
        ("book", '{"who": {"name": "A", "age": 3}, "rooms": [{"beds": 1}, {"beds": 2}], "a.b": "x", "free": {"any": [1]}}', []),
        ("book", '{"who": {"age": "3", "name": null}, "rooms": [{"beds": 1}, {"bed": 2}, 7]}', ["missing rooms[1].beds", "missing who.name", "mistyped rooms[2]", "mistyped who.age", "unknown rooms[1].bed"]),
        ("book", '{"who": [], "rooms": []}', ["mistyped who"]), ("book", '{"who": {}}', ["missing who.name"]),
    ]
    calls = [(1, 0, k, f"c{k}", tool, text, None) for k, (tool, text, _) in enumerate(cases)]
    got = lines(spark, [], calls, [(1, f"c{k}", "r", 0) for k in range(len(cases))])
    assert {r.place: r.problems for r in got if r.kind == 1} == {k: c[2] for k, c in enumerate(cases)}


def test_no_row_is_lost(spark):
    ask = ("find", '{"text": "x"}', None)
    calls = [(1, 5, 0, "a", *ask), (1, 0, 3, "a", *ask), (1, 0, 3, "a", *ask), (None, 0, 0, "a", *ask), (2, 0, 0, None, *ask), (2, 0, 0, None, *ask)]
    results = [(1, "a", "r", 0), (1, "a", "r", 0), (1, "zz", None, 0), (2, None, "lost", 0), (None, "a", "lost", 0)]
    got = lines(spark, [], calls, results)
    assert [(r.conv_id, r.turn, r.place, r.kind, r.problems) for r in got] == [
        (None, None, None, 2, ["no such call"]), (None, 0, 0, 1, ["no identifier", "no result"]),
        (1, None, None, 2, ["no such call"]), *[(1, 0, 3, 1, ["repeated identifier"])] * 2, *[(1, 0, 3, 2, [])] * 2, (1, 5, 0, 1, ["repeated identifier"]),
        (2, None, None, 2, ["no such call"]), *[(2, 0, 0, 1, ["no identifier", "no result"])] * 2,
    ]


def test_steps_match_a_plain_search(spark):
    draw = random.Random(3)
    calls = {}
    for conv in range(12):
        for k in range(14):
            reach = range(k) if conv % 3 else range(14)  # every third conversation can have circles
            calls[conv, f"c{k}"] = (k % 2, [f"c{draw.choice(reach)}" for _ in range(draw.randint(0, 2)) if reach] + ["gone"] * (draw.random() < 0.1))
    got = lines(spark, [], [(conv, turn, 0, i, "stop", "{}", needs) for (conv, i), (turn, needs) in calls.items()], [(conv, i, "", 0) for conv, i in calls])

    def step(conv, call, seen=()):
        """The place in the order, or None for a call that leads into a circle."""
        turn, needs = calls[conv, call]
        if call in seen:
            return None
        below = [step(conv, n, (*seen, call)) for n in needs if n != "gone" and calls[conv, n][0] == turn]
        return None if None in below else 1 + max(below, default=0)

    circles = 0
    for r in got:
        call = json.loads(r.line)["call_id"]
        turn, needs = calls[r.conv_id, call]
        want = step(r.conv_id, call)
        circles += want is None
        assert want is None or r.step == want
        if r.kind == 1:
            later = [f"needs the later call {n}" for n in needs if n != "gone" and calls[r.conv_id, n][0] > turn]
            assert r.problems == sorted({*later, *["needs no known call gone"] * ("gone" in needs), *["needs itself"] * (want is None)})
    assert circles and len(got) == 2 * len(calls)


def test_empty_tables(spark):
    assert lines(spark, [], [], []) == []
