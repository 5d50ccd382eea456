"""Per-county seasonal ARIMA (p, 0, 0)(0, 1, 1) models with weekly seasonality.

Models are fitted by conditional least squares, as in Box and Jenkins, "Time Series Analysis". Counties are
fitted in parallel, each on its own daily series.
"""

import sys
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from salescast.runtime import repartition_across_cores

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_WEEK = 7

_MODEL_SCHEMA = (
    "county string, last_ds date, status string, orders array<int>, seasonal_orders array<int>, "
    "ar array<double>, seasonal_ma double, forecast array<double>"
)
# Candidates for the seasonal moving-average coefficient: 0 repeats last week, near 1 averages many weeks.
_SEASONAL_MA_GRID = (0.0, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.94, 0.97)


@dataclass(frozen=True)
class Arima:
    """ARIMA settings. ``p`` is chosen per county by AIC, up to ``max_ar_order``. ``days`` is the forecast horizon."""

    kind: ClassVar[str] = "arima"
    max_ar_order: int = 3
    days: int = 30


def fit_counties(daily_series: DataFrame, settings: Arima) -> DataFrame:
    """Fit each county's gap-free daily series, returning its model and ``forecast`` for the days after ``last_ds``.

    If ``status`` is not ``fitted``, all coefficients are zero and the forecast repeats the last week (seasonal naive).
    """

    def fit_county(history: pd.DataFrame) -> pd.DataFrame:
        y = history.sort_values("ds")["y"].to_numpy(float)
        try:
            with np.errstate(over="raise", invalid="raise"):
                ar, seasonal_ma = _fit(y, settings.max_ar_order)
                status, forecast = "fitted", _forecast(
                    y, ar, seasonal_ma, settings.days
                )
        except (ValueError, FloatingPointError) as error:
            status, forecast = str(error), np.resize(y[-DAYS_PER_WEEK:], settings.days)
            ar, seasonal_ma = np.zeros(0), 0.0
        model = {
            "county": history["county"].iloc[0],
            "last_ds": history["ds"].max(),
            "status": status,
            "orders": [len(ar), 0, 0],
            "seasonal_orders": [0, 1, 1, DAYS_PER_WEEK],
            "ar": ar,
            "seasonal_ma": seasonal_ma,
            "forecast": forecast,
        }
        return pd.DataFrame([model])

    histories = repartition_across_cores(
        daily_series.select("county", "ds", "y"), "county"
    )
    return histories.groupBy("county").applyInPandas(fit_county, _MODEL_SCHEMA)


def _invert_seasonal_ma(y: np.ndarray, seasonal_ma: float) -> np.ndarray:
    """Apply weekly differencing and invert the seasonal MA term, leaving a pure autoregressive series."""
    values = y[DAYS_PER_WEEK:] - y[:-DAYS_PER_WEEK]
    for start in range(DAYS_PER_WEEK, len(values), DAYS_PER_WEEK):
        week = values[start : start + DAYS_PER_WEEK]
        week += (
            seasonal_ma
            * values[start - DAYS_PER_WEEK : start - DAYS_PER_WEEK + len(week)]
        )
    return values


def _fit(y: np.ndarray, max_order: int) -> tuple[np.ndarray, float]:
    """Return the stationary AR coefficients and the seasonal MA coefficient that minimize AIC."""
    if len(y) < 3 * DAYS_PER_WEEK + max_order:
        raise ValueError("too few days")
    candidates = []
    for seasonal_ma in _SEASONAL_MA_GRID:
        lag_matrix = sliding_window_view(
            _invert_seasonal_ma(y, seasonal_ma), max_order + 1
        )[:, ::-1]
        for order in range(max_order + 1):
            target = lag_matrix[:, 0]
            lags = lag_matrix[:, 1 : order + 1]
            ar = np.linalg.lstsq(lags, target, rcond=None)[0]
            if np.all(np.abs(np.roots([1, *-ar])) < 1):
                variance = max(np.mean((target - lags @ ar) ** 2), np.finfo(float).tiny)
                candidates.append(
                    (len(target) * np.log(variance) + 2 * order, ar, seasonal_ma)
                )
    return min(candidates, key=lambda candidate: candidate[0])[1:]


def _forecast(
    y: np.ndarray, ar: np.ndarray, seasonal_ma: float, days: int
) -> np.ndarray:
    values = list(y)
    ar_series = list(_invert_seasonal_ma(y, seasonal_ma))
    for _ in range(days):
        ar_prediction = sum(
            weight * ar_series[-lag] for lag, weight in enumerate(ar, start=1)
        )
        values.append(
            values[-DAYS_PER_WEEK]
            + ar_prediction
            - seasonal_ma * ar_series[-DAYS_PER_WEEK]
        )
        ar_series.append(ar_prediction)
    return np.array(values[len(y) :])
