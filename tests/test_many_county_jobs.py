"""End-to-end tests of the training and scoring jobs on the sparse code path used for high county cardinality."""

import json

import pytest

from salescast.models import regressors
from salescast.models.regressors import Boosted, Forest, Linear
from salescast.operators.series import FEATURES, HISTORY_FEATURES
from salescast.plans import enriched, forecasting, model_selection, serving, training
from salescast.runtime import create_literal_df
from salescast.schemas import PAYLOAD_FIELDS
from salescast.streaming.scoring import stream_payload_scoring
from tests.support import (
    day,
    write_input_tables,
    make_frame,
    population_frame,
    rmse,
    collect_sorted_rows,
    sales_frame,
    warehouse_frame,
    weekly_demand,
)
from tests.test_many_counties import forbid_dense_fits

BOOSTER = Boosted(trees=2, depth=4)
CANDIDATE_MODELS = (Linear(), Forest(trees=3, depth=1), BOOSTER)


@pytest.fixture(autouse=True)
def two_counties_are_many(monkeypatch):
    monkeypatch.setattr(regressors, "DENSE_COUNTIES", 1)
    forbid_dense_fits(monkeypatch)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write synthetic input tables with sales for two counties, a scoring payload and a forecast request."""
    sales_by_county = {
        "ALDER": weekly_demand(100, 200),
        "BIRCH": weekly_demand(1000, 200, seed=1),
    }
    lines = [
        {
            "county_name": county,
            "county_fips_code": county,
            "ordered_on": day(n),
            "sales_dollars": dollars,
        }
        for county, series in sales_by_county.items()
        for n, dollars in enumerate(series)
    ]
    records = [
        dict.fromkeys(FEATURES, 1) | dict.fromkeys(HISTORY_FEATURES, level)
        for level in (50, 1000, None)
    ]
    request_schema = (
        "request_id bigint, user_intent string, county string, start_date date"
    )
    return write_input_tables(
        tmp_path_factory.mktemp("data"),
        warehouse_lines=warehouse_frame(spark, sales_by_county),
        invoice_lines=sales_frame(spark, *lines),
        population_estimates=population_frame(spark, {"estimate": 500}),
        holiday_calendar=create_literal_df(
            spark, [(day(50), "Feast")], "holiday_date date, holiday_name string"
        ),
        scoring_payloads=make_frame(
            spark,
            PAYLOAD_FIELDS,
            [dict(payload_id=1, body=json.dumps({"features": records}))],
        ),
        forecast_requests=create_literal_df(
            spark, [(1, None, "BIRCH", day(200))], request_schema
        ),
    )


def test_same_day_training(spark, data):
    scored = training.train_boosted_same_day(spark, data, method=BOOSTER).toPandas()

    assert (
        len(scored) == 2 * 170
        and rmse(scored.y, scored.prediction) < 0.2 * scored.y.std()
    )


def test_enriched_training(spark, data):
    search = model_selection.RandomSearch(
        2, 2, space=model_selection.SearchSpace((1,), ((4, 0.1),), BOOSTER)
    )
    scored = enriched.train_enriched_forecaster(spark, data, search=search).toPandas()

    assert (
        len(scored) == 2 * 140
        and rmse(scored.target_y, scored.prediction) < 0.2 * scored.target_y.std()
    )


def test_best_model_scoring(spark, data):
    scored = (
        forecasting.best_model_scoring(spark, data, None, CANDIDATE_MODELS)
        .toPandas()
        .dropna()
    )
    errors = scored.iloc[0][["linear_rmse", "forest_rmse", "boosted_rmse"]]

    assert rmse(scored.target_y, scored.forecast) == pytest.approx(errors.min())


def test_learning_curve_beyond_checkpoint_interval(spark, data):
    curve = model_selection.boosting_learning_curve(
        spark, data, Boosted(trees=23, depth=1)
    )
    errors = [
        error
        for _, error in collect_sorted_rows(
            curve.where("split = 'train'"), "round_no", "rmse"
        )
    ]

    assert len(set(errors)) == 24 and errors == sorted(errors, reverse=True)


def test_model_comparison(spark, data):
    results = model_selection.model_comparison(
        spark, data, contenders=CANDIDATE_MODELS
    ).collect()

    assert len(results) == 6 and all(row.rmse < row.baseline_rmse for row in results)


def test_default_training(spark, data):
    scored = training.train_boosted_forecaster(spark, data, method=BOOSTER).toPandas()

    assert (
        len(scored) == 2 * 140
        and rmse(scored.target_y, scored.prediction) < 0.2 * scored.target_y.std()
    )


def test_parallel_weekly_retraining(spark, data):
    weeks = training.weekly_retrain(
        spark, data, None, [day(160), day(170)], BOOSTER
    ).collect()

    assert len(weeks) == 2 and all(
        week.validation_rmse < 0.2 * week.baseline_rmse for week in weeks
    )


def test_forecast_request_serving(spark, data):
    (response,) = serving.request_forecasts(spark, data).collect()

    assert len(response.outlook) == 30 and response.forecast_total == pytest.approx(
        30_000, rel=0.1
    )


def test_latest_days_scoring(spark, data):
    means = forecasting.score_latest_days(spark, data).groupBy("county").avg("forecast")

    assert dict(means.collect()) == pytest.approx(
        {"ALDER": 100, "BIRCH": 1000}, rel=0.1
    )


def test_payload_scoring(spark, data):
    low, high, rejected = (
        row.forecast
        for row in serving.score_payloads(spark, data).sort("record_no").collect()
    )

    assert low < high and rejected is None


def test_streaming_payload_scoring_matches_batch(spark, data, store):
    streamed = collect_sorted_rows(stream_payload_scoring(spark, data, str(store.root)))

    assert len(streamed) == 3 and streamed == collect_sorted_rows(
        serving.score_payloads(spark, data, str(store.root))
    )
