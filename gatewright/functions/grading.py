"""Expressions that derive a rule's PASS or FAIL status from its failure count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"


def failed_percent(failed_count: Column, total_count: Column) -> Column:
    """Return the failure percentage if ``total_count`` is positive, otherwise 0.

    The calculation must use doubles and divide before multiplying, so 7 out of 100 evaluates to
    slightly above 7. Stored verdicts can only be verified if every job computes it the same way.
    """
    return F.when(
        total_count > 0, failed_count.cast("double") / total_count.cast("double") * 100
    ).otherwise(0.0)


def rule_status(failed_count: Column, total_count: Column, threshold: Column) -> Column:
    """Return FAIL if the failure percentage is strictly above ``threshold`` (0 if null), otherwise PASS."""
    return F.when(
        failed_percent(failed_count, total_count) > F.coalesce(threshold, F.lit(0.0)),
        FAIL,
    ).otherwise(PASS)
