"""Rules: reusable checks bound to a column, a severity and a failure rate threshold.

Two control tables define them. The *catalog* has ``check_id`` and ``query_template``, and
optionally ``row_level`` and ``check_kind``. The *rule table* has ``check_id``, ``target_table``,
``target_column``, ``criticality`` and ``active``, and optionally ``rule_id``, ``rule_set``,
``threshold`` and ``check_params``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.errors import BadControlTable, BadParams, NoActiveRules
from gatewright.plans import templates
from gatewright.plans.standard import STANDARD_CHECKS

logger = logging.getLogger(__name__)

HARD = 1

# Rules are compiled into the query plan, so they are the only input collected to the driver. A
# control table above this limit is rejected because it is almost certainly the wrong table.
MAX_CONTROL_ROWS = 100_000

_REQUIRED_FIELDS = ("check_id", "target_column", "criticality")


@dataclass(frozen=True)
class Rule:
    """One check applied to one column. ``target_table`` is only used as a label in the log."""

    rule_id: int
    check_id: int
    template: str
    target_column: str
    target_table: str | None = None
    criticality: int = HARD
    threshold: float = 0.0
    check_params: str | None = None
    row_level: bool = False

    def __str__(self) -> str:
        return f"rule {self.rule_id} (check_id={self.check_id} on {self.target_column})"

    @property
    def hard(self) -> bool:
        """Whether failing this rule quarantines the record. Soft failures are only counted."""
        return self.criticality == HARD

    def sql(self, table: str) -> str:
        """Render the query that selects the ``record_id`` of records in ``table`` that fail this rule."""
        try:
            params = templates.parse_params(self.check_params)
        except ValueError as error:
            raise BadParams(f"{self} has unusable check_params: {error}") from error
        if missing_params := templates.missing_names(self.template, params):
            raise BadParams(f"{self} lacks the parameters {', '.join(missing_params)}")
        return (
            templates.render_template(self.template, table, self.target_column, params)
            .strip()
            .rstrip(";")
        )


class RuleSet(tuple[Rule, ...]):
    """The rules for one run, sorted by ``rule_id``."""

    def __new__(cls, rules: Iterable[Rule] = ()):
        sorted_rules = sorted(rules, key=lambda rule: rule.rule_id)
        if len({rule.rule_id for rule in sorted_rules}) < len(sorted_rules):
            raise BadControlTable("Two rules have the same rule_id")
        return super().__new__(cls, sorted_rules)

    def where(self, predicate: Callable[[Rule], bool]) -> RuleSet:
        return RuleSet(filter(predicate, self))

    @property
    def hard(self) -> RuleSet:
        return self.where(lambda rule: rule.hard)

    @property
    def soft(self) -> RuleSet:
        return self.where(lambda rule: not rule.hard)

    @property
    def row_level(self) -> RuleSet:
        """The rules that evaluate each row independently of other rows."""
        return self.where(lambda rule: rule.row_level)


def filter_active_rules(
    rule_table: DataFrame, rule_set: str | None = None
) -> DataFrame:
    """Return the rows where ``active`` is true, optionally restricted to one rule set."""
    active_df = rule_table.where("active")
    return (
        active_df
        if rule_set is None
        else active_df.where(F.col("rule_set") == rule_set)
    )


def rule_sets_for(rule_table: DataFrame, target_table: str) -> list[str]:
    """Return the names of the rule sets with any rule, active or not, for ``target_table``."""
    rule_sets_df = rule_table.where(F.col("target_table") == target_table).select(
        "rule_set"
    )
    return sorted(
        {row["rule_set"] for row in _collect_control_rows(rule_sets_df, "rule table")}
    )


def load_catalog(catalog_df: DataFrame) -> dict[int, tuple[str, bool]]:
    """Map each check ID to its template and row-level flag. Duplicate IDs must not conflict.

    ``check_kind`` declares a template equivalent to the standard check of that name, regardless of
    its SQL. The standard check then runs in its place, including its skew handling.
    """
    standard_checks = {
        check.check_name: (check.query_template, check.row_level)
        for check in STANDARD_CHECKS
    }
    checks: dict[int, tuple[str, bool]] = {}
    for row in _collect_control_rows(catalog_df, "check catalog"):
        if row.get("check_id") is None or row.get("query_template") is None:
            raise BadControlTable(
                f"A catalog row lacks its check_id or query_template: {row}"
            )
        if row.get("check_kind") not in (None, *standard_checks):
            raise BadControlTable(
                f"There is no standard check named {row['check_kind']!r}"
            )
        check = standard_checks.get(
            row.get("check_kind"), (row["query_template"], bool(row.get("row_level")))
        )
        if checks.setdefault(int(row["check_id"]), check) != check:
            raise BadControlTable(
                f"The catalog defines check_id={row['check_id']} in two ways"
            )
    return checks


def load_rules(
    rule_table: DataFrame, catalog_df: DataFrame, rule_set: str | None = None
) -> RuleSet:
    """Load the active rules with their templates. Rules with an unknown check are skipped with a warning."""
    rows = _collect_control_rows(
        filter_active_rules(rule_table, rule_set), "rule table"
    )
    if not rows:
        raise NoActiveRules(
            "There is no active rule"
            + (f" in the rule set {rule_set!r}" if rule_set else "")
        )
    checks = load_catalog(catalog_df)
    rules = []
    for default_rule_id, row in enumerate(sorted(rows, key=repr), start=1):
        if missing_fields := [
            name for name in _REQUIRED_FIELDS if row.get(name) is None
        ]:
            raise BadControlTable(
                f"An active rule lacks its {' and '.join(missing_fields)}: {row}"
            )
        check_id = int(row["check_id"])
        if check_id not in checks:
            logger.warning(
                "Skipping the rule on %s: the catalog has no check_id=%d",
                row["target_column"],
                check_id,
            )
            continue
        template, row_level = checks[check_id]
        rules.append(
            Rule(
                rule_id=(
                    default_rule_id
                    if row.get("rule_id") is None
                    else int(row["rule_id"])
                ),
                check_id=check_id,
                template=template,
                target_column=row["target_column"],
                target_table=row.get("target_table"),
                criticality=int(row["criticality"]),
                threshold=float(row.get("threshold") or 0),
                check_params=row.get("check_params"),
                row_level=row_level,
            )
        )
    return RuleSet(rules)


def _collect_control_rows(table: DataFrame, description: str) -> list[dict[str, Any]]:
    rows = table.take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise BadControlTable(
            f"The {description} has more than {MAX_CONTROL_ROWS} rows"
        )
    return [
        {name.lower(): value for name, value in row.asDict().items()} for row in rows
    ]
