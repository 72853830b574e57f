"""Detect bivariate outliers within each group using the Mahalanobis distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.joins import lookup_join

MIN_POINTS = 30
MIN_DETERMINANT = 1e-9

# The 99.9th percentile of the score under a bivariate normal distribution.
OUTLIER_SCORE_THRESHOLD = 13.8


def fit_gaussians(points: DataFrame, group_col: str) -> DataFrame:
    """Fit the mean and covariance of ``x`` and ``y`` per group, skipping groups with too few or collinear points."""
    return (
        points.groupBy(group_col)
        .agg(
            F.count("*").alias("points"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.var_pop("x").alias("var_x"),
            F.var_pop("y").alias("var_y"),
            F.covar_pop("x", "y").alias("cov"),
        )
        .withColumn("determinant", F.expr("var_x * var_y - cov * cov"))
        .where(
            (F.col("points") >= MIN_POINTS) & (F.col("determinant") >= MIN_DETERMINANT)
        )
    )


def score_points(points: DataFrame, gaussians: DataFrame, group_col: str) -> DataFrame:
    """Add ``score`` (squared Mahalanobis distance) and the ``unusual`` flag. Groups without a model are dropped."""
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    score = (
        F.col("var_y") * dx * dx - 2 * F.col("cov") * dx * dy + F.col("var_x") * dy * dy
    ) / F.col("determinant")
    scored = lookup_join(points, gaussians, [group_col]).select(
        *points.columns, score.alias("score")
    )
    return scored.withColumn("unusual", F.col("score") > OUTLIER_SCORE_THRESHOLD)
