"""Chat turns with tool calls, as canonical JSON lines.

Calls and results come as tables of their own, in any order, and are joined by call
identifier. Each call follows the turn that made it and the calls of that turn whose
results it needs, and precedes its own results, whatever turn they were logged in;
all precede the next turn. Arguments are checked against the tools' schemas. One line
is returned per message, so a conversation of any length is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.tables import stored

CALL = ["conv_id", "call_id"]
IN_TURN = ["conv_id", "turn", "call_id"]
LAST_NAME = r'(\[\]|\.?"[^"]*"|\.?[^.\[\]"]+)$'


def _given() -> Column:
    """A key for a call's tool and arguments, so that equal ones are checked once."""
    return F.unhex(F.sha2(F.to_json(F.struct("tool", "arguments")), 256)).alias("given")


def argument_problems(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """(given, problems) of each distinct tool and arguments in ``calls`` that do not fit ``parameters``.

    ``parameters`` has tool, parameter, type (string, number, boolean, array or object)
    and required. A parameter within another is written as a path: ``filter.year`` is a
    member of an object, ``tags[]`` stands for each member of an array, and a name with a
    dot or bracket is put in double quotes. Arrays and objects without such entries may
    hold anything. A null parameter names a tool that takes none. Optional arguments may
    also be null. Text that is no JSON, or repeats a name in an object, is no object.
    """
    distinct = calls.select(_given(), "tool", F.try_parse_json("arguments").alias("value")).dropDuplicates(["given"])
    is_object = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False))
    known = parameters.select("tool").distinct()
    found = [
        distinct.filter(~is_object).select("given", F.lit("arguments are no object").alias("problem")),
        distinct.join(known, "tool", "left_anti").select("given", F.lit("unknown tool").alias("problem")),
    ]
    schema = parameters.filter("parameter is not null").select("tool", F.col("parameter").alias("path"), "type", "required", F.regexp_replace("parameter", LAST_NAME, "").alias("inside"))
    depth = schema.agg(F.max(F.size(F.split("path", r"\.|\[\]")))).first()[0] or 1
    opened = distinct.filter(is_object).join(known, "tool", "left_semi").select("given", "tool", "value", F.lit("").alias("path"), F.lit("").alias("at"))
    name = F.when(F.col("m.key").rlike(r"[.\[\]]"), F.concat(F.lit('"'), "m.key", F.lit('"'))).otherwise(F.col("m.key"))
    dot = F.when(F.col("o.path") == "", "").otherwise(".")
    kind = F.regexp_extract(F.schema_of_variant("m.value"), "^[A-Z]+", 0)
    for _ in range(depth):
        members = (
            opened.alias("o").lateralJoin(calls.sparkSession.tvf.variant_explode(F.col("o.value").outer()).alias("m"))
            .select(
                "o.given", "o.tool", F.col("o.at").alias("within"), F.col("m.value").alias("value"),
                F.concat("o.path", F.when(F.col("m.key").isNull(), "[]").otherwise(F.concat(dot, name))).alias("path"),
                F.concat("o.at", F.when(F.col("m.key").isNull(), F.concat(F.lit("["), "m.pos", F.lit("]"))).otherwise(F.concat(dot, name))).alias("at"),
                F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "number").otherwise(F.lower(kind)).alias("kind"),
            )
            .join(schema.drop("inside"), ["tool", "path"], "left")
        )
        about = lambda text, where: F.concat(F.lit(f"{text} "), where)
        misfit = (
            F.when(F.col("type").isNull(), about("unknown", F.col("at")))
            .when(F.col("kind") == "void", F.when(F.col("required"), about("missing", F.col("at"))))
            .when(F.col("kind") != F.col("type"), about("mistyped", F.col("at")))
        )
        found.append(members.select("given", misfit.alias("problem")))
        needed = schema.filter("required and path not like '%[]'").select("tool", F.col("inside").alias("path"), F.col("path").alias("wanted"))
        expected = opened.join(needed, ["tool", "path"]).select("given", F.col("at").alias("within"), F.col("path").alias("base"), F.col("wanted").alias("path"))
        absent = expected.join(members.select("given", "within", "path"), ["given", "within", "path"], "left_anti")
        found.append(absent.select("given", about("missing", F.concat("within", F.expr("substring(path, length(base) + 1)"))).alias("problem")))
        inner = schema.select("tool", F.col("inside").alias("path")).distinct()
        opened = members.filter("kind = type and kind in ('object', 'array')").join(inner, ["tool", "path"], "left_semi").select("given", "tool", "value", "path", "at")
    problems = found[0]
    for more in found[1:]:
        problems = problems.union(more)
    return problems.filter("problem is not null").groupBy("given").agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def call_steps(needs: DataFrame) -> DataFrame:
    """(conv_id, turn, call_id, step, circle) of each call in ``needs`` (conv_id, turn, call_id, needed).

    Calls that need no other of their turn are step 1 and have no row here; every other
    call comes one step after the last that it needs. Those that need each other, and the
    ones that need these, come last and have ``circle`` set. One round of joins finds the
    calls of one step, so the rounds are as many as the longest chain within a turn.
    """
    waiting, step = stored(needs.select(*IN_TURN, "needed").distinct(), "needs"), 2
    number = waiting.select(IN_TURN).distinct().count()
    out = waiting.select(*IN_TURN, F.lit(0).alias("step"), F.lit(False).alias("circle")).limit(0)
    while number:
        calls = waiting.select(IN_TURN).distinct()
        still = stored(waiting.join(calls.withColumnRenamed("call_id", "needed"), ["conv_id", "turn", "needed"], "left_semi").select(*IN_TURN, "needed"), "needs")
        left = still.select(IN_TURN).distinct().count()
        circle = left == number
        free = calls if circle else calls.join(still, IN_TURN, "left_anti")
        out = out.union(free.select(*IN_TURN, F.lit(step).alias("step"), F.lit(circle).alias("circle")))
        waiting, number, step = still, 0 if circle else left, step + 1
    return out


def _line(**fields: Column) -> Column:
    """A JSON object with its keys in order; null fields are left out."""
    return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))


def _if(condition: Column, problem: str) -> Column:
    return F.when(condition, F.array(F.lit(problem))).otherwise(F.array().cast("array<string>"))


def chat_lines(turns: DataFrame, calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every turn, call and result as one canonical JSON line, to be read in order of conv_id, turn, step, place and kind.

    ``turns`` has conv_id, turn, role and text; ``calls`` conv_id, turn, place (within its
    turn), call_id, tool, arguments and needs (identifiers of the calls whose results it
    uses, or null); ``results`` conv_id, call_id and text; other columns are ignored.
    Every row gives a line. Calls that share an identifier have the problem "repeated
    identifier", and their results follow the first of them by turn and place; all of
    several results stay. Calls with a null identifier have no results, and what they need
    is not looked at. A result without its call has no turn and the problem "no such call".
    A need that no call of the conversation meets, or only one of a later turn, is a
    problem, as are calls that need each other. Returns conv_id, turn, step (0 for the
    turn itself), place, kind (0 turn, 1 call, 2 result), line and problems (sorted;
    empty when there are none).
    """
    none = F.array().cast("array<string>")
    said = turns.select("conv_id", "turn", F.lit(0).alias("step"), F.lit(0).alias("place"), F.lit(0).alias("kind"), _line(role=F.col("role"), text=F.col("text")).alias("line"), none.alias("problems"))

    of_id = calls.filter("conv_id is not null and call_id is not null").groupBy(*CALL).agg(F.min(F.struct("turn", "place")).alias("first"), F.count("*").alias("n"))
    needs = calls.select(*IN_TURN, F.explode("needs").alias("needed")).filter("conv_id is not null and call_id is not null and needed is not null").distinct()
    met = needs.join(of_id.select("conv_id", F.col("call_id").alias("needed"), F.col("first.turn").alias("needed_turn"), F.lit(True).alias("exists")), ["conv_id", "needed"], "left")
    met = stored(met, "met-needs")
    steps = call_steps(met.filter("needed_turn = turn"))
    unmet = F.when(F.col("exists").isNull(), F.concat(F.lit("needs no known call "), "needed")).when(F.col("needed_turn") > F.col("turn"), F.concat(F.lit("needs the later call "), "needed"))
    unmet = met.select(*IN_TURN, unmet.alias("problem")).filter("problem is not null").groupBy(IN_TURN).agg(F.collect_set("problem").alias("unmet"))

    answered = results.filter("conv_id is not null and call_id is not null").select(*CALL, F.lit(True).alias("answered")).distinct()
    asked = (
        calls.select(*IN_TURN, "place", "tool", "arguments", _given())
        .join(of_id.join(answered, CALL, "left").select(*CALL, "n", "answered"), CALL, "left")
        .join(steps, IN_TURN, "left").join(unmet, IN_TURN, "left").join(argument_problems(calls, parameters), "given", "left")
    )
    canonical = F.try_parse_json("arguments")
    call = lambda arguments: _line(call_id=F.col("call_id"), role=F.lit("call"), tool=F.col("tool"), arguments=arguments)
    problems = F.concat(
        F.coalesce("problems", none), F.coalesce("unmet", none), _if(F.col("circle"), "needs itself"), _if(F.col("n") > 1, "repeated identifier"),
        _if(F.col("n").isNull(), "no identifier"), _if(F.col("answered").isNull(), "no result"),
    )
    step = F.coalesce("step", F.lit(1)).alias("step")
    asked = asked.select("conv_id", "turn", step, "place", F.lit(1).alias("kind"), F.when(canonical.isNull(), call(F.col("arguments"))).otherwise(call(canonical)).alias("line"), F.array_sort(problems).alias("problems"))

    told = (
        results.select(*CALL, "text").join(of_id.select(*CALL, "first.turn", "first.place", "n"), CALL, "left").join(steps, IN_TURN, "left")
        .select("conv_id", "turn", F.when(F.col("n").isNotNull(), step).alias("step"), "place", F.lit(2).alias("kind"),
                _line(call_id=F.col("call_id"), role=F.lit("result"), text=F.col("text")).alias("line"), _if(F.col("n").isNull(), "no such call").alias("problems"))
    )
    return said.union(asked).union(told)
