"""Business rules as Catalyst predicates.

A :class:`Rule` names an error code, the field it reads and the condition a
value must meet to pass. ``rule_errors`` turns an ordered list of rules into
one ``array<string>`` column listing every failed code in rule order. A null
predicate fails, so a missing field gets its rule's code.

The builders here are generic; ``eventgate.claims`` holds the claim preset.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventgate.functions import clock

Check = Callable[[Column, dt.datetime], Column]


@dataclass(frozen=True)
class Rule:
    """One business rule: its error code, the field it reads and its pass condition."""

    code: str
    field: str
    check: Check

    def passes(self, value: Column, as_of: dt.datetime) -> Column:
        """Pass condition; null counts as a failure."""
        return F.coalesce(self.check(value, as_of), F.lit(False))


def not_blank(field: str, code: str | None = None) -> Rule:
    """Non-null and not empty after trimming U+0020 spaces (tabs and other spaces are content)."""
    return Rule(code or f"missing_{field}", field, lambda c, _: F.length(F.trim(c)) > 0)


def one_of(field: str, values: Sequence[str], code: str) -> Rule:
    """Exactly one of ``values``; case-sensitive, no trimming."""
    allowed = list(values)
    return Rule(code, field, lambda c, _: c.isin(allowed))


def in_range(field: str, low_exclusive: float, high_inclusive: float, code: str) -> Rule:
    """``low < x <= high`` on the value as given; NaN and infinities outside the bounds fail."""
    return Rule(
        code,
        field,
        lambda c, _: (c > F.lit(low_exclusive)) & (c <= F.lit(high_inclusive)) & ~F.isnan(c),
    )


def matches(field: str, pattern: str, code: str) -> Rule:
    """Whole-string match of a Java regular expression (anchor it with ``^`` and ``\\z``)."""
    return Rule(code, field, lambda c, _: c.rlike(pattern))


def date_not_after_run(field: str, code: str) -> Rule:
    """A date on or before the UTC date of the run time."""
    return Rule(code, field, lambda c, as_of: c <= F.lit(clock.run_date(as_of)))


def time_not_after_run(field: str, tolerance_seconds: int, code: str) -> Rule:
    """Whole epoch seconds at most the run time's plus a tolerance; no lower bound."""
    return Rule(
        code,
        field,
        lambda c, as_of: F.unix_seconds(c) <= F.lit(clock.epoch_seconds(as_of) + tolerance_seconds),
    )


def rule_errors(
    rules: Sequence[Rule],
    field: Callable[[str], Column],
    as_of: dt.datetime | str,
) -> Column:
    """Ordered codes of the failed rules; an empty array when all pass."""
    instant = clock.as_instant(as_of)
    codes = [F.when(~r.passes(field(r.field), instant), F.lit(r.code)) for r in rules]
    return F.array_compact(F.array(*codes))


def failing(rule: Rule, field: Callable[[str], Column], as_of: dt.datetime | str) -> Column:
    """True for a row that fails ``rule``."""
    return ~rule.passes(field(rule.field), clock.as_instant(as_of))
