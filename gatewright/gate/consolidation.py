"""Consolidate record versions into one golden record per key, so deduplication does not lose valid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.columns import concat_matching_labels, quote
from gatewright.plans.checks import KEY
from gatewright.plans.mask import FailureMask
from gatewright.plans.rules import RuleSet
from gatewright.plans.verdicts import evaluate_rows


def build_golden_records(
    versions_df: DataFrame,
    rules: RuleSet,
    fields: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Return the latest record per non-null key, with each of ``fields`` set to its latest valid value.

    A value is valid if it is not null and its row passes all row-level ``rules`` that target that
    column. ``borrowed_fields`` lists the fields taken from an older version. This uses a single
    aggregation, so each task shuffles one row per key regardless of the number of versions.
    """
    mask = FailureMask(rules)
    version_order = F.struct(*newest_by)

    def get_latest_valid_value(field: str) -> Column:
        value = F.col(quote(field))
        field_rules = rules.where(lambda rule: rule.target_column == field)
        is_valid = value.isNotNull() & (F.expr(mask.count(field_rules)) == 0)
        return F.max_by(
            F.struct(value.alias("value"), version_order.alias("age")),
            F.when(is_valid, version_order),
        )

    aggregated_df = (
        evaluate_rows(versions_df.where(F.col(KEY).isNotNull()), rules)
        .groupBy(KEY)
        .agg(
            F.max_by(F.struct(*map(quote, versions_df.columns)), version_order).alias(
                "newest"
            ),
            F.max(version_order).alias("newest_age"),
            F.struct(
                *[get_latest_valid_value(field).alias(field) for field in fields]
            ).alias("usable"),
        )
    )
    latest_record = F.col("newest")
    latest_valid = F.col("usable")
    values = {name: latest_record[name] for name in versions_df.columns}
    values |= {
        field: F.coalesce(latest_valid[field]["value"], latest_record[field])
        for field in fields
    }
    borrowed_fields = concat_matching_labels(
        {field: latest_valid[field]["age"] < F.col("newest_age") for field in fields}
    )
    return aggregated_df.select(
        *[value.alias(name) for name, value in values.items()],
        borrowed_fields.alias("borrowed_fields"),
    )
