"""Bitmasks, stored in BIGINT columns, that record which rules a row or key fails.

Masks are combined with ``bit_or`` in a hash aggregate, so partial aggregation reduces any number
of failures for a key to one narrow row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewright.plans.rules import Rule, RuleSet

_BITS_PER_COLUMN = 63


class FailureMask:
    """Encodes and decodes the mask columns of a rule set. Returned strings are SQL expressions."""

    def __init__(self, rules: RuleSet):
        self.rules = rules
        self.columns = [
            f"_failed_{index}"
            for index in range(max(len(rules) - 1, 0) // _BITS_PER_COLUMN + 1)
        ]
        self._places = {
            rule: (
                self.columns[position // _BITS_PER_COLUMN],
                1 << position % _BITS_PER_COLUMN,
            )
            for position, rule in enumerate(rules)
        }

    def pack(self, conditions: Mapping[Rule, str]) -> list[str]:
        """Return mask column expressions that set each given rule's bit when its condition is true."""
        terms_by_column: dict[str, list[str]] = {column: [] for column in self.columns}
        for rule, condition in conditions.items():
            column, bit = self._places[rule]
            terms_by_column[column].append(f"if({condition}, {bit}L, 0L)")
        return [
            f"{' | '.join(terms) or '0L'} AS {column}"
            for column, terms in terms_by_column.items()
        ]

    def merged(self) -> list[Column]:
        """Return aggregates that combine the masks of all rows in a group with bitwise OR."""
        return [F.bit_or(column).alias(column) for column in self.columns]

    def fails(self, rule: Rule) -> str:
        column, bit = self._places[rule]
        return f"({column} & {bit}L) != 0"

    def count(self, rules: Iterable[Rule]) -> str:
        """Return an expression that counts how many of ``rules`` failed."""
        bits_by_column = dict.fromkeys(self.columns, 0)
        for rule in rules:
            column, bit = self._places[rule]
            bits_by_column[column] |= bit
        return (
            "bigint("
            + " + ".join(
                f"bit_count({column} & {bits}L)"
                for column, bits in bits_by_column.items()
            )
            + ")"
        )

    def rule_ids(self, rules: Iterable[Rule]) -> str:
        """Return an array expression with the IDs of the failed ``rules``, in ascending order."""
        id_exprs = ", ".join(
            f"if({self.fails(rule)}, {rule.rule_id}L, NULL)" for rule in rules
        )
        return f"array_compact(CAST(array({id_exprs}) AS ARRAY<BIGINT>))"

    def failure_counts(self) -> str:
        """Return an aggregate expression for the array of failed row counts, in rule order."""
        count_exprs = ", ".join(f"count_if({self.fails(rule)})" for rule in self.rules)
        return f"CAST(array({count_exprs}) AS ARRAY<BIGINT>)"
