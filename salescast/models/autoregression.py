"""A linear autoregressive model of daily sales, pooled across counties and forecast recursively."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.series import LAGS, county_window, with_history_features

# Eigenvalues below this fraction of the largest indicate collinear features and are treated as zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Autoregression:
    intercept: float
    weights_by_lag: dict[int, float]


def fit(daily_series: DataFrame, lags: Sequence[int] = LAGS) -> Autoregression:
    """Fit by least squares on all days that have every lag, taking the minimum-norm solution if there are several.

    Spark aggregates the normal equations, so the driver only solves one equation per coefficient.
    """
    training_rows = with_history_features(daily_series, lags, sizes=()).filter(
        F.isnotnull(f"y_lag_{max(lags)}")
    )
    features = [F.lit(1.0), *(F.col(f"y_lag_{lag}") for lag in lags)]
    product_sums = [
        F.coalesce(F.sum(left * right), F.lit(0.0))
        for left in features
        for right in (*features, F.col("y"))
    ]
    normal_equations = np.reshape(
        training_rows.agg(F.array(*product_sums)).first()[0], (len(features), -1)
    )
    intercept, *weights = _solve_min_norm(
        normal_equations[:, :-1], normal_equations[:, -1]
    ).tolist()
    return Autoregression(intercept, dict(zip(lags, weights, strict=True)))


def forecast(daily_series: DataFrame, model: Autoregression, days: int) -> DataFrame:
    """Forecast ``yhat`` for the ``days`` after each county's last date, feeding each prediction into the next step.

    Counties whose history is no longer than the maximum lag are skipped.
    """
    max_lag = max(model.weights_by_lag)
    window = county_window()

    def append_prediction(history: Column, _: Column) -> Column:
        terms = (
            weight * F.element_at(history, -lag)
            for lag, weight in model.weights_by_lag.items()
        )
        return F.array_append(history, sum(terms, F.lit(model.intercept)))

    flagged_series = daily_series.withColumn(
        "is_recent", F.lead("ds", max_lag + 1).over(window).isNull()
    )
    recent_history = (
        flagged_series.filter("is_recent")
        .groupBy("county")
        .agg(
            F.max("ds").alias("last_ds"),
            F.sort_array(F.collect_list(F.struct("ds", "y")))["y"].alias("history"),
        )
        .filter(F.size("history") > max_lag)
    )
    extended_history = F.aggregate(
        F.sequence(F.lit(1), F.lit(days)),
        F.col("history").cast("array<double>"),
        append_prediction,
    )
    day_no = F.col("index") + 1
    predictions = recent_history.select(
        "county",
        "last_ds",
        F.posexplode(F.slice(extended_history, -days, days)).alias("index", "yhat"),
    )
    return predictions.select(
        "county",
        day_no.alias("day_no"),
        F.date_add("last_ds", day_no).alias("ds"),
        "yhat",
    )


def _solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of ``gram @ x == moments``.

    The rank is determined on rescaled equations, since dollar features are much larger than the intercept column.
    The null space is then projected out in the original units, in which the norm is measured.
    """
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    eigenvectors = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    solution_basis = eigenvectors[:, is_nonzero]
    null_basis = np.linalg.qr(eigenvectors[:, ~is_nonzero])[0]
    solution = solution_basis @ (solution_basis.T @ moments / eigenvalues[is_nonzero])
    return solution - null_basis @ (null_basis.T @ solution)
