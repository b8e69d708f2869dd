"""Range flags and first-match rule labelling.

A rule set is data: an ordered list of :class:`Rule`, folded into one ``CASE WHEN`` expression.
Comparisons with null are unknown, so a rule whose test is null falls through to the next one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def range_flag(c: Column | str, lo, hi, inside: bool = True) -> Column:
    """Inclusive range test that never returns null: a null value is neither inside nor outside."""
    c = F.col(c) if isinstance(c, str) else c
    test = c.between(lo, hi) if inside else ((c < lo) | (c > hi))
    return F.coalesce(test, F.lit(False))


@dataclass(frozen=True)
class Rule:
    """One labelling rule: every listed test must hold.

    ``lengths`` lists allowed length classes; ``tests`` maps a measure name to ``(operator, value)``.
    """

    label: str
    lengths: tuple[str, ...] | None = None
    tests: tuple[tuple[str, str, float], ...] = field(default_factory=tuple)

    def condition(self, columns: Mapping[str, Column]) -> Column:
        parts = []
        if self.lengths is not None:
            parts.append(columns["length"].isin(list(self.lengths)))
        for name, op, value in self.tests:
            parts.append(_OPS[op](columns[name], F.lit(value)))
        out = F.lit(True)
        for p in parts:
            out = out & p
        return out


def label_by_rules(rules: Iterable[Rule], default: str | None, columns: Mapping[str, Column]) -> Column:
    """First matching rule wins; ``default`` (possibly null) when none matches."""
    expr = None
    for rule in rules:
        cond = rule.condition(columns)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


# Catalogue rules: length class, power, seats and price of an offer.
CATALOGUE_RULES = (
    Rule("citadine economique", ("courte",), (("power", "<", 100), ("price", "<", 20000))),
    Rule("citadine standard", ("courte",), (("power", ">=", 100), ("price", ">=", 20000))),
    Rule("familiale", ("moyenne", "longue"), (("seats", ">=", 5), ("price", "<", 35000))),
    Rule("suv/crossover", ("longue", "tres longue"), (("seats", ">=", 5), ("price", ">=", 35000))),
    Rule("sportive", None, (("power", ">=", 200), ("price", ">=", 40000))),
    Rule("luxe", None, (("price", ">=", 50000),)),
)
CATALOGUE_DEFAULT = "autre"

# Client-vehicle rules: length class, seats and price of a registered vehicle.
CLIENT_RULES = (
    Rule("citadine", ("courte",), (("seats", "<=", 4), ("price", "<", 20000))),
    Rule("compacte", ("moyenne",), (("seats", ">=", 4), ("price", "<", 25000))),
    Rule("berline", ("moyenne", "longue"), (("seats", ">=", 5), ("price", ">=", 30000))),
    Rule("break", ("longue",), (("seats", ">=", 5),)),
    Rule("SUV", ("longue", "tres longue"), (("seats", ">=", 5), ("price", ">=", 35000))),
    Rule("monospace", ("longue", "tres longue"), (("seats", ">=", 6),)),
)
CLIENT_DEFAULT = "citadine"

# The catalogue rules read from the last back to the first, with no default.
REVERSED_CATALOGUE_RULES = tuple(reversed(CATALOGUE_RULES))
REVERSED_CATALOGUE_DEFAULT = None


def vehicle_columns(length: Column, seats: Column, price: Column, power: Column | None = None) -> dict:
    cols = {"length": length, "seats": seats, "price": price}
    if power is not None:
        cols["power"] = power
    return cols
