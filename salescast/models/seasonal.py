"""Per-county forecasting models with a piecewise-linear trend plus yearly and weekly seasonality.

Based on Taylor and Letham, "Forecasting at Scale" (2018). Counties are fitted in parallel, each from
at most one row per day. The result is a coefficient table that can be scored with native SQL expressions.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.runtime import repartition_across_cores

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FITTED = "fitted"
DAYS_PER_YEAR = 365.25
DAYS_PER_WEEK = 7.0
COVERAGE = 0.8

# The trend is level + slope * day. Each changepoint in ``bends`` adds its ``change`` to the slope from its ``day`` on.
# ``waves`` holds the Fourier terms. Both percentile arrays cover the 0th through 100th percentiles.
_MODEL_SCHEMA = (
    "status string, converged boolean, first_ds date, last_ds date, daily_mean double, "
    "level double, slope double, bends array<struct<day: double, change: double>>, "
    "waves array<struct<period: double, frequency: double, sine: double, cosine: double>>, "
    "typical_size double, error_percentiles array<double>, sales_percentiles array<double>"
)
_COEFFICIENTS = (
    *("converged", "level", "slope", "bends", "waves"),
    *("typical_size", "error_percentiles", "sales_percentiles"),
)
_TREND_PRIOR = 5.0
_MIN_NOISE = 1e-8


@dataclass(frozen=True)
class Seasonal:
    """Seasonal model hyperparameters. Priors apply to sales scaled to at most 1 and time scaled to [0, 1].

    Both seasonalities are always fitted, so with under a year of history, forecasts for the unobserved part of the year
    can be unreliable. The fit is ``converged`` if every weight changes by less than ``tolerance`` within ``max_steps``
    iterations. Prediction intervals come from blocked cross-validation, holding out ``held_out_days`` at a time.
    """

    kind: ClassVar[str] = "seasonal"
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    changepoints: int = 25
    changepoint_range: float = 0.8
    yearly_order: int = 10
    weekly_order: int = 3
    tolerance: float = 1e-5
    max_steps: int = 10_000
    held_out_days: int = 30


def fit_counties(
    daily_df: DataFrame, settings: Seasonal, keys: Sequence[str] = ("county",)
) -> DataFrame:
    """Fit one row of coefficients per county or finer-grained ``keys``. ``status`` is ``fitted`` or the error message."""

    def fit_county(history_pdf: pd.DataFrame) -> pd.DataFrame:
        history_pdf = history_pdf.sort_values("day")
        days = history_pdf["day"].to_numpy(float)
        y = history_pdf["y"].to_numpy(float)
        model = dict.fromkeys(_COEFFICIENTS)
        try:
            model.update(_fit(days, y, settings), status=FITTED)
        except (ValueError, FloatingPointError) as error:
            model.update(status=str(error))
        metadata = {
            **{key: history_pdf[key].iloc[0] for key in keys},
            "first_ds": history_pdf["ds"].iloc[0],
            "last_ds": history_pdf["ds"].iloc[-1],
            "daily_mean": y.sum() / (np.ptp(days) + 1),
        }
        return pd.DataFrame([metadata | model])

    history_df = daily_df.select(*keys, "ds", F.unix_date("ds").alias("day"), "y")
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in history_df.dtypes if name in keys
    )
    return (
        repartition_across_cores(history_df, *keys)
        .groupBy(*keys)
        .applyInPandas(fit_county, f"{key_schema}, {_MODEL_SCHEMA}")
    )


def fitted(models_df: DataFrame) -> DataFrame:
    return models_df.where(F.col("status") == FITTED)


def predict(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``yhat`` for each row's ``county`` and ``ds``. Rows for counties without a fitted model are dropped."""
    return predict_with_components(df, models_df).select(*df.columns, "yhat")


def predict_with_components(
    df: DataFrame,
    models_df: DataFrame,
    coverage: float = COVERAGE,
    keys: Sequence[str] = ("county",),
) -> DataFrame:
    """Add ``trend``, ``yearly`` and ``weekly``, their sum ``yhat``, and the bounds ``yhat_lower`` and ``yhat_upper``.

    ``coverage`` is the fraction of actual sales expected within the prediction interval. The interval combines
    out-of-sample errors, which scale with the forecast, and trend uncertainty. The lower bound can be negative only
    if the county's net sales are negative (returns exceed sales) at the lower-tail quantile.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1")
    components = {
        "trend": _trend(),
        "yearly": _seasonal_component(DAYS_PER_YEAR),
        "weekly": _seasonal_component(DAYS_PER_WEEK),
    }
    yhat = F.col("trend") + F.col("yearly") + F.col("weekly")
    tail_prob = (1 - coverage) / 2

    def compute_margin(relative_error: Column) -> Column:
        scaled_error = F.greatest(relative_error, F.lit(0.0)) * (
            F.col("typical_size") + F.abs(yhat)
        )
        return F.hypot(
            scaled_error, NormalDist().inv_cdf(tail_prob) * F.sqrt(_trend_variance())
        )

    floor = F.least(_quantile("sales_percentiles", tail_prob), F.lit(0.0))
    lower = F.greatest(
        yhat - compute_margin(-_quantile("error_percentiles", tail_prob)), floor
    )
    upper = F.greatest(
        yhat + compute_margin(_quantile("error_percentiles", 1 - tail_prob)), floor
    )
    return (
        df.join(fitted(models_df), list(keys))
        .withColumns(components)
        .select(
            *df.columns,
            *components,
            yhat.alias("yhat"),
            lower.alias("yhat_lower"),
            upper.alias("yhat_upper"),
        )
    )


def backtest(
    daily_df: DataFrame,
    settings: Seasonal,
    origins: Sequence[date],
    days: int,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Run a rolling-origin backtest, returning forecasts and actuals (``y``) for the ``days`` after each ``origin``.

    One model is fitted per county and origin, using only data up to that date, and all are fitted in a single
    stage. ``mean_so_far`` is the mean of the county's daily sales series up to the origin.
    """
    keys = ("county", "origin")
    days_ahead = F.col("days_ahead")
    exploded_df = (
        daily_df.withColumn(
            "origin", F.explode(F.lit(list(origins)).cast("array<date>"))
        )
        .withColumn("days_ahead", F.datediff("ds", "origin"))
        .where(days_ahead <= days)
    )
    models_df = fit_counties(exploded_df.where(days_ahead <= 0), settings, keys)
    historical_mean = F.avg(F.when(days_ahead <= 0, F.col("y"))).over(
        Window.partitionBy(*keys)
    )
    holdout_df = exploded_df.withColumn("mean_so_far", historical_mean).where(
        days_ahead > 0
    )
    return predict_with_components(holdout_df, models_df, coverage, keys)


def _trend() -> Column:
    day = F.unix_date("ds")

    def add_changepoint(acc: Column, changepoint: Column) -> Column:
        return acc + changepoint["change"] * F.greatest(
            day - changepoint["day"], F.lit(0.0)
        )

    return F.aggregate("bends", F.col("level") + F.col("slope") * day, add_changepoint)


def _seasonal_component(period: float) -> Column:
    def add_fourier_term(acc: Column, term: Column) -> Column:
        angle = term["frequency"] * F.unix_date("ds")
        return acc + term["sine"] * F.sin(angle) + term["cosine"] * F.cos(angle)

    return F.aggregate(
        F.filter("waves", lambda term: term["period"] == period),
        F.lit(0.0),
        add_fourier_term,
    )


def _quantile(percentiles_col: str, probability: float) -> Column:
    lower_index, fraction = divmod(100 * probability, 1)
    return (1 - fraction) * F.col(percentiles_col)[int(lower_index)] + fraction * F.col(
        percentiles_col
    )[int(lower_index) + 1]


def _trend_variance() -> Column:
    """Estimate the future trend variance, assuming changepoints keep their historical rate and magnitude.

    A Laplace-distributed slope change with mean magnitude ``s`` has variance ``2 s^2``, and its effect on the trend
    grows linearly with time. Over ``h`` days at ``r`` changepoints per day, the variance is ``2 s^2 r h^3 / 3``.
    """
    total_change = F.aggregate(
        "bends", F.lit(0.0), lambda acc, changepoint: acc + F.abs(changepoint["change"])
    )
    mean_change = total_change / F.greatest(F.size("bends"), F.lit(1))
    changepoints_per_day = F.try_divide(
        F.size("bends"), F.datediff("last_ds", "first_ds")
    )
    days_ahead = F.greatest(F.datediff("ds", "last_ds"), F.lit(0))
    return 2 * mean_change**2 * changepoints_per_day * days_ahead**3 / 3


def _fit(days: np.ndarray, y: np.ndarray, settings: Seasonal) -> dict:
    """Fit a single time series and return its coefficients, in dollars and days since the Unix epoch."""
    if len(y) < 2:
        raise ValueError("fewer than two rows")
    span, scale = np.ptp(days), np.abs(y).max() or 1.0

    num_eligible = max(int(settings.changepoint_range * len(y)), 1)
    changepoint_indices = (
        np.linspace(0, num_eligible - 1, min(settings.changepoints + 1, num_eligible))
        .round()
        .astype(int)
    )
    changepoint_days = days[changepoint_indices[1:]]
    seasonalities = (
        (DAYS_PER_YEAR, settings.yearly_order),
        (DAYS_PER_WEEK, settings.weekly_order),
    )
    fourier_terms = [
        (period, n) for period, order in seasonalities for n in range(1, order + 1)
    ]
    periods, harmonics = np.reshape(fourier_terms, (-1, 2)).T
    frequencies = 2 * np.pi * harmonics / periods

    angles = np.outer(days, frequencies)
    hinge_features = np.maximum(days[:, None] - changepoint_days, 0) / span
    design = np.column_stack(
        [
            np.ones_like(days),
            (days - days[0]) / span,
            hinge_features,
            np.sin(angles),
            np.cos(angles),
        ]
    )
    with np.errstate(over="raise", invalid="raise"):
        normalized_weights, precision, converged = _fit_map_weights(
            design, y / scale, len(changepoint_days), settings
        )
        fold_ids = (days[-1] - days) // min(settings.held_out_days, span // 2 + 1)
        holdout_yhat = scale * _held_out_forecasts(
            design, y / scale, precision, fold_ids
        )
        weights = scale * normalized_weights
        mean_abs_sales = np.abs(y).mean() or 1.0
        relative_errors = (y - holdout_yhat) / (mean_abs_sales + np.abs(holdout_yhat))

    (intercept, slope), slope_deltas, sines, cosines = np.split(
        weights, np.cumsum([2, len(changepoint_days), len(frequencies)])
    )
    fourier_params = {
        "period": periods,
        "frequency": frequencies,
        "sine": sines,
        "cosine": cosines,
    }
    return {
        "converged": converged,
        "level": intercept - slope * days[0] / span,
        "slope": slope / span,
        "bends": pd.DataFrame(
            {"day": changepoint_days, "change": slope_deltas / span}
        ).to_dict("records"),
        "waves": pd.DataFrame(fourier_params).to_dict("records"),
        "typical_size": mean_abs_sales,
        "error_percentiles": np.percentile(relative_errors, range(101)),
        "sales_percentiles": np.percentile(y, range(101)),
    }


def _fit_map_weights(
    design: np.ndarray, y: np.ndarray, num_changepoints: int, settings: Seasonal
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Estimate MAP weights by iteratively reweighted ridge regression, updating the noise and changepoint penalties.

    Setting each changepoint's variance in proportion to its previous magnitude makes its normal prior act as a
    Laplace prior, so the slope changes only where the data supports it. Returns the weights, the left-hand side of
    the final normal equations and whether the fit converged.
    """
    changepoint_slice = slice(2, 2 + num_changepoints)
    variances = np.full(design.shape[1], settings.seasonality_prior**2, dtype=float)
    variances[:2] = _TREND_PRIOR**2
    variances[changepoint_slice] = settings.changepoint_prior**2
    gram, moments = design.T @ design, design.T @ y

    weights = np.zeros(len(variances))
    noise_variance = y.var()
    for _ in range(settings.max_steps):
        precision = gram + np.diag(max(noise_variance, _MIN_NOISE) / variances)
        prev_weights = weights
        weights = np.linalg.solve(precision, moments)
        if np.abs(weights - prev_weights).max() < settings.tolerance:
            return weights, precision, True
        noise_variance = np.mean((y - design @ weights) ** 2)
        variances[changepoint_slice] = settings.changepoint_prior * np.maximum(
            np.abs(weights[changepoint_slice]), 1e-9
        )
    return weights, precision, False


def _held_out_forecasts(
    design: np.ndarray, y: np.ndarray, precision: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Compute out-of-fold predictions, holding out each fold in turn and refitting with the same penalties."""
    moments = design.T @ y
    forecasts = np.empty_like(y)
    for fold_id in np.unique(fold_ids):
        fold_mask = fold_ids == fold_id
        fold_x = design[fold_mask]
        forecasts[fold_mask] = fold_x @ np.linalg.solve(
            precision - fold_x.T @ fold_x, moments - fold_x.T @ y[fold_mask]
        )
    return forecasts
