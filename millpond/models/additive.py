"""A linear model with additive effects for categorical features of any cardinality.

Effects are stored as DataFrames rather than coefficients: each is estimated by an aggregation and applied by a join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.models.linear import LinearModel, fit
from millpond.operators.frames import union_by_name
from millpond.storage.scratch import materialize, workspace

# Shrink each effect towards zero, as if its category value had this many extra rows with zero effect.
_PRIOR_ROWS = 0.5
_BACKFIT_ITERATIONS = 3


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model plus an ``effect`` lookup table per categorical column. Null and unseen values contribute zero."""

    line: LinearModel
    effects: Mapping[str, DataFrame]

    def with_prediction(self, df: DataFrame, features: Column) -> DataFrame:
        return _with_effects(df, self.effects).withColumn(
            "prediction", self.line.predict(features) + F.col("effects")
        )

    def all_effects(self) -> DataFrame:
        return union_by_name(
            table.select(
                F.lit(name).alias("category"), F.col(name).alias("value"), "effect"
            )
            for name, table in self.effects.items()
        )


def fit_additive(
    train_df: DataFrame,
    categorical_columns: Sequence[str],
    features: Column,
    label: Column,
) -> AdditiveModel | None:
    """Fit by least-squares backfitting, fitting each term to the others' residuals. Return None for empty input."""
    linear_model = fit(train_df, features, label)
    effects = {}
    if linear_model is None:
        return None
    with workspace() as materialize_temp:
        for materializer in [materialize_temp] * (_BACKFIT_ITERATIONS - 1) + [
            materialize
        ]:
            for name in categorical_columns:
                effects.pop(name, None)
                partial_predictions = (
                    AdditiveModel(linear_model, effects)
                    .with_prediction(train_df, features)
                    .dropna(subset=[name])
                )
                effect = F.sum(label - F.col("prediction")) / (
                    F.count("*") + _PRIOR_ROWS
                )
                effects[name] = materializer(
                    partial_predictions.groupBy(name).agg(effect.alias("effect"))
                )
            linear_model = fit(
                _with_effects(train_df, effects), features, label - F.col("effects")
            )
    return AdditiveModel(linear_model, effects)


def _with_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    df = df.withColumn("effects", F.lit(0.0))
    for name, table in effects.items():
        joined = df.join(table, name, "left")
        df = joined.withColumn("effects", F.expr("effects + coalesce(effect, 0)")).drop(
            "effect"
        )
    return df
