"""Check that every model beats a naive baseline on held-out days of the shared test tables."""

import numpy as np
import pandas as pd
import pytest

from salescast.models.regressors import Boosted
from salescast.plans import (
    features_sql,
    forecasting,
    model_selection,
    serving,
    training,
)
from tests.support import rmse, run_sql


@pytest.fixture(scope="module")
def split_rows(data_dir):
    return run_sql(
        f"{features_sql.WITH_SPLIT_ROWS} SELECT * FROM split_rows", data_dir
    ).to_pandas()


def test_default_boosted_model_beats_training_mean_on_both_splits(
    spark, data_dir, split_rows
):
    predictions = training.train_boosted_forecaster(spark, data_dir).toPandas()
    train, validation = (rows for _, rows in predictions.groupby("split"))
    mean = train.target_y.mean()

    assert (
        len(predictions) == len(split_rows)
        and np.isfinite(predictions.prediction).all()
    )
    assert rmse(train.target_y, train.prediction) < 0.7 * rmse(
        train.target_y, [mean] * len(train)
    )
    assert (validation.target_y - validation.prediction).abs().mean() < (
        validation.target_y - mean
    ).abs().mean()


@pytest.mark.parametrize(
    "job",
    [training.linear_baseline, training.forest_forecaster],
    ids=["linear", "forest"],
)
def test_forecasters_beat_training_mean(spark, data_dir, split_rows, job):
    predictions = job(spark, data_dir).toPandas()
    assert (
        len(predictions.merge(split_rows, on=["county", "ds", "split"]))
        == len(predictions)
        == len(split_rows)
    )

    mean = predictions[predictions.split == "train"].target_y.mean()
    for _, rows in predictions.groupby("split"):
        assert rmse(rows.target_y, rows.prediction) < rmse(
            rows.target_y, [mean] * len(rows)
        )


def test_same_day_boosted_model_beats_training_mean(spark, data_dir):
    predictions = training.train_boosted_same_day(
        spark, data_dir, method=Boosted(trees=3)
    ).toPandas()
    train, validation = (rows for _, rows in predictions.groupby("split"))

    assert len(predictions) == run_sql(features_sql.SAME_DAY_ROWS, data_dir).num_rows
    assert rmse(validation.y, validation.prediction) < rmse(
        validation.y, [train.y.mean()] * len(validation)
    )


def test_seasonal_models_beat_county_mean_baseline(spark, data_dir, split_rows):
    means = (
        split_rows[split_rows.split == "train"]
        .groupby("county")
        .y.agg(["mean", "size"])
        .query("size >= 2")
    )
    forecasts = (
        training.train_seasonal_forecaster(spark, data_dir)
        .toPandas()
        .join(means, on="county")
    )

    assert (
        len(forecasts)
        == (
            split_rows.county.isin(means.index) & (split_rows.split == "validation")
        ).sum()
    )
    long_history = forecasts[forecasts["size"] >= 200]
    assert rmse(long_history.y, long_history.yhat) < rmse(
        long_history.y, long_history["mean"]
    )


def test_seasonal_from_base_rmse_is_near_or_below_county_mean_baseline(spark, data_dir):
    forecasts = training.train_seasonal_from_base(spark, data_dir).toPandas()
    rows = run_sql(features_sql.SAME_DAY_ROWS, data_dir).to_pandas()
    means = rows[rows.ds < forecasts.ds.min()].groupby("county").y.agg(["mean", "size"])
    long_history = forecasts.join(means, on="county").query("size >= 200")

    assert np.isfinite(forecasts.yhat).all()
    assert rmse(long_history.y, long_history.yhat) <= 1.25 * rmse(
        long_history.y, long_history["mean"]
    )


def test_outlooks_beat_county_mean_baseline_on_observed_days(spark, data_dir):
    daily = run_sql(features_sql.DAILY_SERIES, data_dir).to_pandas()
    outlooks = (
        serving.forecast_outlook(spark, data_dir)
        .select("county", "ds", "yhat")
        .distinct()
        .toPandas()
    )
    observed = daily.assign(usual=daily.groupby("county").y.transform("mean")).merge(
        outlooks, on=["county", "ds"]
    )

    assert rmse(observed.y, observed.yhat) < rmse(observed.y, observed.usual)


def test_recursive_forecast_extends_every_county_with_enough_history(spark, data_dir):
    forecasts = forecasting.recursive_daily_forecast(spark, data_dir).toPandas()
    counties = (
        run_sql(features_sql.GAP_FILLED_SERIES, data_dir)
        .to_pandas()
        .groupby("county")
        .ds.agg(["max", "size"])
    )

    assert np.isfinite(forecasts.yhat).all() and set(
        forecasts.groupby("county").size()
    ) == {30}
    assert dict(forecasts.groupby("county").ds.min() - pd.Timedelta(days=1)) == dict(
        counties.query("size > 30")["max"]
    )


def test_seasonal_prediction_intervals_have_near_nominal_coverage(spark, data_dir):
    forecasts = forecasting.seasonal_forecast_intervals(spark, data_dir).toPandas()

    assert np.allclose(
        forecasts.trend + forecasts.yearly + forecasts.weekly, forecasts.yhat
    )
    assert forecasts.y.between(
        forecasts.yhat_lower, forecasts.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.05)
    assert (forecasts.yhat_lower < 0).mean() < 0.01


def test_backtest_scores_each_day_in_window_once(spark, data_dir):
    errors = model_selection.seasonal_backtest(spark, data_dir).toPandas()
    forecastable = run_sql(
        f"""WITH daily AS ({features_sql.DAILY_SERIES})
            SELECT 30 - (DATE '2025-12-31' - ds) % 30 AS days_ahead FROM daily this
            WHERE ds > DATE '2025-12-31' - 360
              AND (SELECT count(*) FROM daily WHERE county = this.county AND this.ds - ds >= days_ahead) >= 2""",
        data_dir,
    ).to_pandas()

    assert dict(zip(errors.days_ahead, errors.pair_count, strict=True)) == dict(
        forecastable.days_ahead.value_counts()
    )
    assert errors.coverage.mean() == pytest.approx(0.8, abs=0.05)


def test_arima_beats_seasonal_naive_baseline(spark, data_dir):
    forecasts = forecasting.arima_forecast(spark, data_dir).toPandas()
    sales = (
        run_sql(features_sql.GAP_FILLED_SERIES, data_dir)
        .to_pandas()
        .set_index(["county", "ds"])
        .y
    )
    baseline = [
        sales[row.county, row.ds - pd.Timedelta(weeks=(row.day_no + 6) // 7)]
        for row in forecasts.itertuples()
    ]

    assert len(forecasts) == 30 * (sales.groupby("county").size() >= 90).sum()
    assert rmse(forecasts.y, forecasts.yhat) < rmse(forecasts.y, baseline)


def test_line_value_model_beats_best_constant_baseline(spark, data_dir):
    lines = forecasting.line_value_model(spark, data_dir).toPandas()
    median_baseline = lines.actual_sales_dollars.median()

    assert np.isfinite(lines.predicted_sales_dollars).all()
    assert (
        lines.absolute_error.mean()
        < 0.9 * (lines.actual_sales_dollars - median_baseline).abs().mean()
    )
