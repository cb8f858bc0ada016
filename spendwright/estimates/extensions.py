"""Predict the probability that a new award's end date is extended within its first year.

Uses logistic regression on features known at signing. All features are categorical, so training
rows are pre-aggregated into weighted combinations and the fit cost is independent of award count.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.models import facts
from spendwright.operators.joins import build_placeholder_rows, union_all
from spendwright.session import materialize
from spendwright.settings import Thresholds

HORIZON_DAYS = 365

# Model features, as SQL expressions over an award's base action.
FEATURES = {
    "psc_group": "psc_group",
    "pricing_type": "pricing_type",
    "award_type": "award_type",
    "scope_basis": "scope_basis",
    "is_large": "obligation_amount >= 10000000",
}

# L2 (ridge) penalty. Shrinks the coefficients of rare feature values toward zero.
PENALTY = 4.0
_NUM_HASHED_FEATURES = 2**14


def award_outcomes(
    staged: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the base date, features and ``extended`` label of each award with a base action."""
    feature_exprs = ", ".join(f"{expr} AS {name}" for name, expr in FEATURES.items())
    base_struct = f"struct(action_date AS base_date, {feature_exprs})"
    base_action = f"min_by({base_struct}, struct(action_date, transaction_key))"
    within_horizon = (
        f"day -> datediff(day, base.base_date) BETWEEN 0 AND {HORIZON_DAYS}"
    )
    return (
        facts.with_end_date_changes(staged)
        .filter(facts.is_extension(thresholds) | ~F.col("is_modification"))
        .groupBy("award_key")
        .agg(
            F.expr(f"{base_action} FILTER (WHERE NOT is_modification) AS base"),
            # Collect distinct dates so the array size is bounded by the number of calendar days.
            F.expr(
                "collect_set(action_date) FILTER (WHERE is_modification) AS extension_days"
            ),
        )
        .filter("base IS NOT NULL")
        .selectExpr(
            "award_key",
            "base.*",
            f"exists(extension_days, {within_horizon}) AS extended",
        )
    )


def train(outcomes: DataFrame) -> PipelineModel:
    """Fit a standard, persistable Spark ML model on awards whose first year is complete."""
    label_counts = outcomes.groupBy(*FEATURES, F.expr("int(extended) AS label")).count()
    # One placeholder row per label keeps the fit well defined on sparse or single-class data.
    placeholders = build_placeholder_rows(
        outcomes.sparkSession, "label", [0, 1]
    ).selectExpr("*", "1L AS count")
    training_data = materialize(
        union_all([label_counts, placeholders]).hint("rebalance")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PENALTY / training_data.agg(F.sum("count")).first()[0],
        standardization=False,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training_data))])


def predict(model: PipelineModel, awards: DataFrame) -> DataFrame:
    """Add each award's extension ``probability``. Unseen and null feature values have no effect."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(awards).select(*awards.columns, probability)


def backtest(
    staged: DataFrame,
    train_before: date,
    first_day: date,
    last_day: date,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Train on awards signed before ``train_before`` and score those signed in a later period."""
    outcomes = materialize(award_outcomes(staged, thresholds))
    model = train(outcomes.filter(F.col("base_date") < train_before))
    predictions = predict(
        model, outcomes.filter(F.col("base_date").between(first_day, last_day))
    )
    return predictions.select("award_key", "base_date", "extended", "probability")
