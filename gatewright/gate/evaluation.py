"""Evaluate a rule set against a source: the phase of a run that precedes any write to its targets."""

from __future__ import annotations

import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from gatewright.errors import CheckError, EmptySource, get_sql_states
from gatewright.operators.joins import split_by_keys
from gatewright.plans.checks import KEY, CheckPlan, LookupTables
from gatewright.plans.rules import Rule, RuleSet
from gatewright.plans.verdicts import (
    CLEAN,
    QUARANTINED,
    SOFT_ONLY,
    VERDICTS,
    summarize_rule_results,
    with_record_id,
    aggregate_key_verdicts,
    tally,
)
from gatewright.session import CODEGEN_SETTINGS, default_settings, forced_settings
from gatewright.sources.scratch import materialize

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_QUOTED_IDENTIFIERS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

# SQLSTATE classes: cardinality violation, data exception, constraint violation, UDF exception, raise_error.
_DATA_ERROR_STATES = ("21", "22", "23", "39", "P0")


@dataclass(frozen=True)
class Evaluation:
    """The result of evaluating a source. Verdicts are materialized, so no method re-executes a rule.

    ``inputs`` holds DataFrames that together cover all data read by the rules. ``key_counts`` maps
    each verdict to its number of keys; ``failed_keys`` and ``seconds`` are keyed by rule id.
    """

    source: DataFrame
    key: str
    rules: RuleSet
    verdicts: DataFrame
    inputs: Sequence[DataFrame]
    key_counts: Mapping[str, int]
    failed_keys: Mapping[int, int]
    seconds: Mapping[int, float]

    @property
    def passed_count(self) -> int:
        return self.key_counts[CLEAN] + self.key_counts[SOFT_ONLY]

    @property
    def quarantined_count(self) -> int:
        return self.key_counts[QUARANTINED]

    def grades(self) -> DataFrame:
        """Return one row per rule with its definition, key counts and status."""
        total_keys = sum(self.key_counts.values())
        failure_counts = ", ".join(
            str(self.failed_keys[rule.rule_id]) for rule in self.rules
        )
        totals_sql = f"SELECT {total_keys}L AS total_rows, CAST(array({failure_counts}) AS ARRAY<BIGINT>) AS failure_counts"
        return summarize_rule_results(
            self.source.sparkSession.sql(totals_sql), self.rules
        )

    def passed(self) -> DataFrame:
        """Return the source rows whose key passes all hard rules."""
        return self._halves[0]

    def quarantined(self) -> DataFrame:
        """Return all source rows whose key fails a hard rule, including that key's valid rows."""
        return self._halves[1]

    @cached_property
    def _halves(self) -> tuple[DataFrame, DataFrame]:
        failed_keys_df = (
            self.verdicts.where("hard_failures > 0").select(KEY).toDF(self.key)
        )
        passed_keys_df = (
            self.verdicts.where("hard_failures = 0").select(KEY).toDF(self.key)
        )
        row_counts_df = self.verdicts.select(KEY, "row_count").toDF(
            self.key, f"{self.key}_rows"
        )
        return split_by_keys(
            self.source, failed_keys_df, load=row_counts_df, others=passed_keys_df
        ).halves


def evaluate(
    source_df: DataFrame,
    rules: RuleSet,
    *,
    key: str = KEY,
    lookups: LookupTables | None = None,
    time_rules: bool | Collection[Rule] = False,
    quoted_identifiers: bool = False,
) -> Evaluation:
    """Eagerly evaluate all rules, raising a ``GateError`` if the source is empty or a rule cannot run.

    The source is scanned more than once and must not change between scans; see ``Table.snapshot``.
    Simple filter rules share one scan and split its execution time evenly. Every other rule runs
    as a separately timed job, as do the rules in ``time_rules`` (all rules if it is ``True``).
    With ``quoted_identifiers``, rules are parsed as ANSI SQL, where ``"x"`` refers to a column.
    """
    if source_df.isEmpty():
        raise EmptySource("The source has no rows")

    def build_plan(subset: RuleSet, isolated_rules: Collection[Rule] = ()) -> CheckPlan:
        with forced_settings(
            source_df.sparkSession, _QUOTED_IDENTIFIERS if quoted_identifiers else {}
        ):
            return CheckPlan(
                with_record_id(source_df, key), subset, lookups, isolated_rules
            )

    plan = build_plan(rules, rules if time_rules is True else time_rules or ())
    failing_keys, seconds = {}, {}
    with default_settings(source_df.sparkSession, CODEGEN_SETTINGS):
        for rule, query in plan.queries.items():
            failing_keys[rule], seconds[rule] = _run(query, partial(str, rule))
        aggregated_df = aggregate_key_verdicts(plan.marks(failing_keys), rules)
        verdicts_df, scan_seconds = _run(
            aggregated_df, partial(_first_to_throw, plan.scanned, build_plan)
        )
    seconds |= {rule: scan_seconds / len(plan.scanned) for rule in plan.scanned}

    totals = tally(verdicts_df, rules).first()
    return Evaluation(
        source_df,
        key,
        rules,
        verdicts_df,
        inputs=(source_df, *plan.queries.values()),
        key_counts={verdict: totals[verdict] for verdict in VERDICTS},
        failed_keys={
            rule.rule_id: count
            for rule, count in zip(rules, totals["failure_counts"], strict=True)
        },
        seconds={rule.rule_id: seconds[rule] for rule in rules},
    )


def _run(
    checks_df: DataFrame, find_offending_rule: Callable[[], object]
) -> tuple[DataFrame, float]:
    """Materialize and time ``checks_df``. ``find_offending_rule`` is called only on a data error."""
    start_time = time.perf_counter()
    try:
        return materialize(checks_df, "checked"), time.perf_counter() - start_time
    except _SPARK_ERRORS as error:
        if _is_data_error(error) and (rule := find_offending_rule()):
            raise CheckError(
                f"{rule} failed on the data: {str(error).strip().splitlines()[0]}"
            ) from error
        raise


def _first_to_throw(
    suspects: RuleSet, planned: Callable[[RuleSet], CheckPlan]
) -> Rule | None:
    """Bisect a failed scan to find the first rule that raises. Return None if the source itself raises."""

    def raises_data_error(subset: Iterable[Rule]) -> bool:
        try:
            planned(RuleSet(subset)).scan.write.save(format="noop", mode="append")
        except _SPARK_ERRORS as error:
            if _is_data_error(error):
                return True
            raise
        return False

    prefix_length = bisect_left(
        range(len(suspects)),
        True,
        key=lambda count: raises_data_error(suspects[:count]),
    )
    return suspects[prefix_length - 1] if prefix_length else None


def _is_data_error(error: Exception) -> bool:
    return any(state.startswith(_DATA_ERROR_STATES) for state in get_sql_states(error))
