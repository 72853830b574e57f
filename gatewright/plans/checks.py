"""Plan the SQL checks of a rule set so that the source is scanned as few times as possible.

Most templates have the form ``SELECT record_id FROM {table_name} WHERE <condition>``, optionally
with extra columns. Their predicates are evaluated together in a single scan. Any other template
runs as a separate Spark SQL query, which reads only the columns it references.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import replace
from typing import NamedTuple, Protocol

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gatewright.errors import CheckError
from gatewright.functions.columns import quote
from gatewright.operators.frames import union_all
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import Rule, RuleSet
from gatewright.plans.standard import get_optimized_template

KEY = "record_id"
SOURCE_VIEW = "checked_rows"

_COMMENTS = r"(?:--[^\n]*+\s*+|(?>/\*.*?\*/)\s*+)*+"
_NAME = r"""(?:\w+|"[^",]+"|`[^`,]+`)"""
_COLUMN = rf"{_NAME}(?:\.{_NAME})*"
_KEY_COLUMN = rf"(?:(?P<owner>\w+)\.)?(?:(?P<quote>[\"`]?){KEY}(?P=quote)|\*)"
_SIMPLE_FILTER_PATTERN = re.compile(
    rf"{_COMMENTS}SELECT\s+(?:DISTINCT\s+)?(?P<selected>(?:{_COLUMN}\s*,\s*)*{_KEY_COLUMN}(?:\s*,\s*{_COLUMN})*)\s+"
    rf"FROM\s+{SOURCE_VIEW}(?:\s+(?:AS\s+)?(?P<alias>\w+))??\s+WHERE\b(?P<condition>.*)",
    re.IGNORECASE | re.DOTALL,
)


class LookupTables(Protocol):
    """Tables that templates can reference by name, such as a dict of DataFrames."""

    def __contains__(self, name: str, /) -> bool: ...

    def __getitem__(self, name: str, /) -> DataFrame: ...


class _RowCondition(NamedTuple):
    """A row-level SQL predicate, which may reference the source as ``alias``."""

    alias: str
    sql: str


class CheckPlan:
    """The analyzed plan for running a rule set against one source.

    ``scanned`` holds the rules evaluated in the shared scan. ``queries`` maps every other rule,
    including those in ``isolated_rules``, to its failing keys. Templates can reference ``lookups``
    by name, in addition to the session's tables.
    """

    def __init__(
        self,
        source_df: DataFrame,
        rules: RuleSet,
        lookups: LookupTables | None = None,
        isolated_rules: Collection[Rule] = (),
    ):
        self.mask = FailureMask(rules)
        scan_candidates = {
            rule: sql
            for rule, sql in _render_queries(rules).items()
            if rule not in isolated_rules
        }
        conditions = _extract_row_conditions(source_df, scan_candidates)
        self.scanned = RuleSet(conditions)
        self.scan = _with_failure_mask(source_df, self.mask, conditions).selectExpr(
            KEY, "1L AS row_count", *self.mask.columns
        )
        with _QueryScope(source_df.sparkSession, lookups) as scope:
            scope.add(SOURCE_VIEW, source_df)
            self.queries = {
                rule: scope.failing_keys(rule)
                for rule in rules
                if rule not in conditions
            }

    def marks(self, failing_keys: Mapping[Rule, DataFrame]) -> DataFrame:
        """Return narrow rows of ``record_id``, ``row_count`` and a failure mask, to aggregate by key.

        Each source row produces one row with a ``row_count`` of 1. Each key in ``failing_keys``
        (``queries`` or their materialized results) produces one with a ``row_count`` of 0.
        """
        key_expr = (
            f"try_cast({KEY} AS {self.scan.schema[0].dataType.simpleString()}) AS {KEY}"
        )
        failure_dfs = (
            keys_df.selectExpr(
                key_expr, "0L AS row_count", *self.mask.pack({rule: "true"})
            )
            for rule, keys_df in failing_keys.items()
        )
        return union_all([self.scan, *failure_dfs])


def with_row_failures(
    source_df: DataFrame, rules: RuleSet, lookups: LookupTables | None = None
) -> DataFrame:
    """Add a failure mask to each row, evaluating the row as if it were a single-row table."""
    queries = _render_queries(rules)
    conditions = _extract_row_conditions(source_df, queries)
    complex_queries = {
        rule: sql for rule, sql in queries.items() if rule not in conditions
    }
    outer_columns = ", ".join(f"_row.{quote(name)}" for name in source_df.columns)
    with _QueryScope(source_df.sparkSession, lookups) as scope:
        for rule, sql in complex_queries.items():
            query = f"SELECT {KEY} FROM (WITH {SOURCE_VIEW} AS (SELECT {outer_columns}) SELECT {KEY} FROM (\n{sql}\n))"
            scope.analyze(
                rule,
                query,
                lambda scoped_query: source_df.alias("_row").where(
                    f"EXISTS ({scoped_query})"
                ),
            )
            if source_df.isStreaming:
                raise CheckError(
                    f"{rule} cannot run on a stream: it is not a plain filter on the source"
                )
            conditions[rule] = _RowCondition("_row", f"EXISTS ({scope.around(query)})")
        return _with_failure_mask(source_df, FailureMask(rules), conditions)


def _render_queries(rules: RuleSet) -> dict[Rule, str]:
    """Render the SQL of every rule up front, so invalid parameters are reported before analysis errors."""
    return {rule: rule.sql(SOURCE_VIEW) for rule in rules}


def _extract_row_conditions(
    source_df: DataFrame, queries: Mapping[Rule, str]
) -> dict[Rule, _RowCondition]:
    """Extract the predicate from each query that is a simple filter on the source.

    Spark validates each candidate: text that continues with ``GROUP BY`` or ``UNION`` is not a
    valid expression, so its rule runs as a separate query.
    """
    conditions = {}
    for rule, sql in queries.items():
        match = _SIMPLE_FILTER_PATTERN.fullmatch(sql)
        if not match or re.search(
            r"\(\s*(SELECT|WITH)\b", match["condition"], re.IGNORECASE
        ):
            continue
        alias = match["alias"] or SOURCE_VIEW
        if (match["owner"] or alias).lower() != alias.lower():
            continue
        condition = _RowCondition(
            alias, f"CASE WHEN {match['condition']}\nTHEN true ELSE false END"
        )
        try:
            source_df.alias(alias).where(condition.sql).selectExpr(
                *match["selected"].split(",")
            )
        except PySparkException:
            continue
        conditions[rule] = condition
    return conditions


def _with_failure_mask(
    source_df: DataFrame, mask: FailureMask, conditions: Mapping[Rule, _RowCondition]
) -> DataFrame:
    flag_columns = {rule: f"_fails_{index}" for index, rule in enumerate(conditions)}
    exprs_by_alias = defaultdict(list)
    for rule, condition in conditions.items():
        exprs_by_alias[condition.alias].append(
            f"{condition.sql} AS {flag_columns[rule]}"
        )
    flagged_df = source_df
    for alias, exprs in exprs_by_alias.items():
        flagged_df = flagged_df.alias(alias).selectExpr("*", *exprs)
    return flagged_df.selectExpr(
        *map(quote, source_df.columns), *mask.pack(flag_columns)
    )


class _QueryScope:
    """Exposes DataFrames to a rule set's queries by name, without replacing existing session views."""

    def __init__(self, spark: SparkSession, lookups: LookupTables | None):
        self._spark = spark
        self._lookups = {} if lookups is None else lookups
        self._views: dict[str, str] = {}

    def __enter__(self) -> _QueryScope:
        return self

    def __exit__(self, *_: object) -> None:
        for view in self._views.values():
            self._spark.catalog.dropTempView(view)

    def add(self, name: str, df: DataFrame) -> None:
        view = f"gatewright_{uuid.uuid4().hex}"
        # The no-op filter gives the view its own plan, so dropping it won't uncache the caller's DataFrame.
        df.where("true").createTempView(view)
        self._views[name.lower()] = view

    def around(self, query: str) -> str:
        ctes = ", ".join(
            f"{quote(name)} AS (SELECT * FROM {view})"
            for name, view in self._views.items()
        )
        return f"WITH {ctes} {query}" if ctes else query

    def failing_keys(self, rule: Rule) -> DataFrame:
        """Return the keys that fail a rule, using an optimized template if one supports the column."""
        if optimized_template := get_optimized_template(rule.template):
            with suppress(CheckError):
                return self.failing_keys(replace(rule, template=optimized_template))
        # Wrapping the template in a subquery makes DDL, DML and other commands fail to parse.
        return self.analyze(
            rule, f"SELECT {KEY} FROM (\n{rule.sql(SOURCE_VIEW)}\n)", self._spark.sql
        )

    def analyze(
        self, rule: Rule, query: str, analyze_fn: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Analyze a rule's query with ``analyze_fn``, registering the lookup tables it references."""
        # Lookups must take precedence over session tables of the same name, so register likely ones first.
        for name in re.findall(
            r"\b(?:FROM|JOIN)\s+`?(\w+)\b(?!`?\.)", query, re.IGNORECASE
        ):
            self._add_lookup(name)
        while True:
            try:
                return analyze_fn(self.around(query))
            except PySparkException as error:
                unresolved_table = (
                    (error.getMessageParameters() or {})
                    .get("relationName", "")
                    .strip("`")
                )
                if not (
                    unresolved_table.isidentifier()
                    and self._add_lookup(unresolved_table)
                ):
                    raise CheckError(
                        f"{rule} cannot run: {str(error).strip().splitlines()[0]}"
                    ) from error

    def _add_lookup(self, name: str) -> bool:
        if name.lower() in (SOURCE_VIEW, *self._views):
            return False
        lookup_name = next(
            (
                candidate
                for candidate in dict.fromkeys([name, name.lower()])
                if candidate in self._lookups
            ),
            None,
        )
        if lookup_name is not None:
            self.add(lookup_name, self._lookups[lookup_name])
        return lookup_name is not None
