"""Predict which payments a manual review would reject."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.text import normalize_text, is_missing
from gatewright.functions.times import seconds_between

INPUT_COLUMNS = (
    "feed",
    "status",
    "currency",
    "amount",
    "fee",
    "net_amount",
    "invoice_ref",
    "event_time",
    "loaded_at",
)

# Feature hashing needs no fitting pass over the data and handles unseen categories.
_NUM_HASHED_FEATURES = 2**12


def train_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to payments labelled with a boolean ``rejected`` column."""
    features = _build_features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    examples = train_df.withColumns(
        {**features, "label": F.col("rejected").cast("double")}
    )
    return Pipeline(stages=[hasher, classifier]).fit(examples)


def with_risk(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the probability of rejection, to every payment, even those with missing or invalid values."""
    scored = model.transform(payments.withColumns(_build_features()))
    return scored.select(
        *payments.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _build_features() -> dict[str, Column]:
    """Build finite numeric features, non-null categorical features and missing-value indicators."""
    amount = F.col("amount").cast("double")
    delay_hours = (
        seconds_between(F.col("event_time"), F.col("loaded_at")).cast("double") / 3600
    )
    numeric_features = {
        "size": F.log1p(F.abs(amount)),
        "delay": F.log1p(F.greatest(delay_hours, F.lit(0.0))),
        "no_usable_amount": amount.isNull() | (amount <= 0),
        "no_usable_time": delay_hours.isNull() | (delay_hours < 0),
        "over_a_year_late": delay_hours > 24 * 365,
        "no_invoice": is_missing(F.col("invoice_ref")),
        "unbalanced": F.col("net_amount") != F.col("amount") - F.col("fee"),
    }
    return {
        **{
            f"_{name}": F.coalesce(feature.cast("double"), F.lit(0.0))
            for name, feature in numeric_features.items()
        },
        **{
            f"_{name}": F.coalesce(normalize_text(F.col(name)), F.lit(""))
            for name in ("feed", "status", "currency")
        },
    }
