"""Learn a failure-rate threshold for each rule from the audit log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.audit.history import SERIES_KEY, deduplicate_log, is_failure
from gatewright.functions.grading import failed_percent
from gatewright.functions.times import timestamp_literal
from gatewright.operators.joins import lookup_join
from gatewright.operators.quantiles import exact_median
from gatewright.sources.scratch import materialize


def fit_thresholds(
    audit_log: DataFrame, test_from: date, *, min_history: int = 10, deviations: int = 5
) -> DataFrame:
    """Fit a threshold per logged rule on runs before ``test_from``, and count its alarms on the remaining runs.

    The threshold is the median failure percentage plus ``deviations`` median absolute deviations,
    capped at 100. Using medians keeps past incidents from inflating it.
    """
    rates = deduplicate_log(audit_log.where("total_rows > 0")).select(
        *SERIES_KEY,
        failed_percent(F.col("failed_rows"), F.col("total_rows")).alias("pct"),
        is_failure().alias("logged_alarm"),
        (F.col("run_timestamp") >= timestamp_literal(test_from)).alias("is_test"),
    )
    rates = materialize(rates, "rates")
    train_df = rates.where("NOT is_test")
    medians = materialize(
        exact_median(train_df, SERIES_KEY, "pct").where(
            F.col("value_count") >= min_history
        ),
        "usual",
    )
    abs_deviations = lookup_join(
        train_df, medians.selectExpr(*SERIES_KEY, "median AS usual_pct"), SERIES_KEY
    ).selectExpr(*SERIES_KEY, "usual_pct", "abs(pct - usual_pct) AS distance")
    thresholds = exact_median(
        abs_deviations, [*SERIES_KEY, "usual_pct"], "distance"
    ).selectExpr(
        *SERIES_KEY,
        "usual_pct",
        f"least(usual_pct + {deviations} * median, 100D) AS learned_threshold",
    )
    return (
        lookup_join(rates, thresholds, SERIES_KEY)
        .groupBy(*SERIES_KEY, "usual_pct", "learned_threshold")
        .agg(
            F.count_if("is_test").alias("test_rows"),
            F.expr("count_if(is_test AND pct > learned_threshold)").alias(
                "learned_alarms"
            ),
            F.expr("count_if(is_test AND logged_alarm)").alias("logged_alarms"),
        )
    )
