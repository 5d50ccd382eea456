"""Forecast error metrics as aggregate expressions, computable in a single pass for any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("rmse", "mae", "r2", "mape", "smape")
# Metrics based on the mean of a per-row error term, which can be updated incrementally from running sums.
MEAN_METRICS = ("rmse", "mae", "mape", "smape")

# Actuals this close to zero are excluded from MAPE because they would dominate the mean.
MAPE_FLOOR = 0.01
# A model is considered overfit if its training R2 exceeds its validation R2 by more than this.
OVERFIT_GAP = 0.1


def error_terms(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return the per-row error term for each mean metric. Undefined terms are null."""
    abs_error = F.abs(actual - predicted)
    abs_actual = F.abs(actual)
    return {
        "rmse": abs_error * abs_error,
        "mae": abs_error,
        "mape": F.when(
            abs_actual > MAPE_FLOOR, F.try_divide(100 * abs_error, abs_actual)
        ),
        "smape": F.try_divide(200 * abs_error, abs_actual + F.abs(predicted)),
    }


def finalize_mean_metric(metric: str, mean: Column) -> Column:
    """Compute a metric's final value from the mean of its ``error_terms``."""
    return F.sqrt(mean) if metric == "rmse" else mean


def error_metrics(
    actual_col: str, predicted_col: str, metrics: Sequence[str] = METRICS
) -> list[Column]:
    """Return one aggregate per metric, aliased to its name. MAPE is a percentage and SMAPE ranges from 0 to 200."""
    terms = error_terms(F.col(actual_col), F.col(predicted_col))
    aggregates = {
        metric: finalize_mean_metric(metric, F.avg(term))
        for metric, term in terms.items()
    }
    aggregates["r2"] = _r2(
        F.when(F.isnotnull(predicted_col), F.col(actual_col)), F.avg(terms["rmse"])
    )
    return [aggregates[metric].alias(metric) for metric in metrics]


def loss_sign(mode: str) -> int:
    """Return the sign that converts a score to a loss: 1 for mode ``min`` and -1 for ``max``."""
    if mode not in ("min", "max"):
        raise ValueError(f"mode must be 'min' or 'max', not {mode!r}")
    return 1 if mode == "min" else -1


def _r2(actual: Column, mean_squared_error: Column) -> Column:
    """Compute R2 as 1 - SSE/SST.

    Return null for fewer than two observations. For constant actuals, return 1 for a perfect fit and 0 otherwise.
    """
    return (
        F.when(F.count(actual) < 2, None)
        .when(F.min(actual) == F.max(actual), (mean_squared_error == 0).cast("double"))
        .otherwise(1 - F.try_divide(mean_squared_error, F.var_pop(actual)))
    )
