"""Dry-run validation that reports how a run would handle each rule, without reading source data."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.plans import templates
from gatewright.plans.checks import SOURCE_VIEW

# Pickle the template helpers by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(templates)


def resolve_checks(rule_table: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Join each rule to its ``query_template``, which is null if the check is not in the catalog."""
    return rule_table.join(
        catalog_df.select("check_id", "query_template").distinct(), "check_id", "left"
    )


def preflight(
    rule_table: DataFrame, catalog_df: DataFrame, source_name: str = SOURCE_VIEW
) -> DataFrame:
    """Add ``rule_state``, ``missing_names`` and ``filled_sql`` to the rule table.

    A run skips ``inactive`` and ``unknown_check`` rules, fails on ``bad_params`` or an ``unfilled``
    placeholder, and executes ``ready`` rules. Templates are rendered by the same code as in a real
    run, so the results always match.
    """

    @F.udf("rule_state STRING, missing_names STRING, filled_sql STRING", useArrow=True)
    def validate_rule(is_active, template, column, check_params):
        if not is_active:
            return "inactive", None, None
        if template is None:
            return "unknown_check", None, None
        try:
            params = templates.parse_params(check_params)
        except ValueError:
            return "bad_params", None, None
        if missing_params := templates.missing_names(template, params):
            return "unfilled", ",".join(missing_params), None
        return (
            "ready",
            None,
            templates.render_template(template, source_name, column, params),
        )

    return (
        resolve_checks(rule_table, catalog_df)
        .withColumn(
            "finding",
            validate_rule("active", "query_template", "target_column", "check_params"),
        )
        .select(*rule_table.columns, "finding.*")
    )
