"""Linear regression whose result is a plain Column expression, so that scoring needs no model object."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.storage.lake import REPORTS, Lake

# Inputs that add up to a constant, as shares and one-hot categories do, need a little ridge to have one solution.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: list[float]

    def predict(self, inputs: Column) -> Column:
        terms = F.zip_with(
            inputs, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(
            terms, F.lit(self.intercept), lambda total, term: total + term
        )


def fit(training: DataFrame, inputs: Column, label: Column) -> LinearModel | None:
    """Least squares over an array of inputs, in one pass that sums the normal equations. None without rows."""
    if training.isEmpty():
        return None
    rows = training.select(
        array_to_vector(inputs).alias("features"), label.alias("label")
    )
    fitted = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(rows)
    return LinearModel(float(fitted.intercept), fitted.coefficients.toArray().tolist())


def report(
    lake: Lake,
    name: str,
    model: LinearModel | None,
    input_names: Sequence[str],
    errors: DataFrame,
) -> None:
    """Store a model's weights with its error on held-out rows as a new version of a report table, and announce it.

    ``errors`` has one column: the prediction minus the actual value, or null where there is none.
    """
    scores = errors.toDF("error").selectExpr(
        "count(error) AS cases",
        "avg(abs(error)) AS mean_absolute_error",
        "sqrt(avg(error * error)) AS rms_error",
    )
    if model:
        weights = F.map_from_arrays(F.lit(list(input_names)), F.lit(model.weights))
        scores = scores.withColumns(
            {"intercept": F.lit(model.intercept), "weights": weights}
        )
    table = lake.table(name, REPORTS)
    table.write(scores)
    cases, mean_absolute, root_mean_squared, *_ = table.read().first()
    lake.notify(
        f"{name} on {cases} later cases: mean absolute error {mean_absolute}, RMS error {root_mean_squared}"
    )


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")
