import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.models import arima, autoregression, line_value, regressors, seasonal
from salescast.models.regressors import Boosted, Forest, Linear
from salescast.models.tuning import SearchSpace, cross_validate
from salescast.operators.evaluation import prepare_lines_for_scoring
from salescast.operators.series import FEATURES, LAGS, build_supervised_rows
from salescast.operators.splits import with_time_blocks
from salescast.runtime import create_literal_df, materialize
from tests.support import (
    assert_rows_equal,
    day,
    rmse,
    collect_sorted_rows,
    sales_frame,
    weekly_demand,
)


def daily_series_frame(spark, **values_by_county):
    rows = [
        (county, day(n), float(y))
        for county, values in values_by_county.items()
        for n, y in enumerate(values)
    ]
    return create_literal_df(spark, rows, "county string, ds date, y double")


@pytest.fixture(scope="module")
def rows(spark):
    """Return supervised rows from one year, so the year feature is constant. One county name is an empty string."""
    counties = {
        "": weekly_demand(100, 200, seed=1),
        "BIRCH": weekly_demand(1000, 200, seed=2),
    }
    return materialize(build_supervised_rows(daily_series_frame(spark, **counties)))


def test_gradient_boosting_default_hyperparameters():
    assert Boosted() == Boosted(trees=200, depth=6, learning_rate=0.1, seed=42)


def test_boosting_step_scales_residual_by_learning_rate(rows):
    one_tree_model, two_tree_model = (
        regressors.fit(Boosted(trees=trees, depth=1), rows) for trees in (1, 2)
    )
    labels, one_tree_preds = np.transpose(
        collect_sorted_rows(
            regressors.predict(rows, one_tree_model), "target_y", "prediction"
        )
    )
    _, two_tree_preds = np.transpose(
        collect_sorted_rows(
            regressors.predict(rows, two_tree_model), "target_y", "prediction"
        )
    )

    step = two_tree_preds - one_tree_preds
    assert step.max() == pytest.approx(0.1 * (labels - one_tree_preds)[step > 0].mean())
    assert regressors.rmse_by_tree_count(two_tree_model, rows) == pytest.approx(
        [rmse(labels, one_tree_preds), rmse(labels, two_tree_preds)]
    )


def test_linear_model_matches_least_squares_with_collinear_features(rows):
    model = regressors.fit(Linear(), rows)
    fitted = regressors.predict(rows, model).toPandas()
    design_matrix = np.column_stack(
        [fitted[list(FEATURES)], fitted.county == "", fitted.county == "BIRCH"]
    )
    ols_predictions = (
        design_matrix @ np.linalg.lstsq(design_matrix, fitted.target_y, rcond=None)[0]
    )
    assert rmse(fitted.target_y, fitted.prediction) == pytest.approx(
        rmse(fitted.target_y, ols_predictions), rel=1e-6
    )

    scoring_df = rows.limit(1).withColumn(
        "county", F.explode(F.lit(["", "BIRCH", "UNSEEN", None]))
    )
    indicators = {
        row.county: list(row.county_indicators)
        for row in model.transform(scoring_df).collect()
    }
    assert indicators == {"": [1, 0], "BIRCH": [0, 1], "UNSEEN": [0, 0], None: [0, 0]}


def test_random_forest_is_independent_of_parallelism_and_partitioning(
    spark, monkeypatch
):
    # Above 10,000 rows, MLlib samples the data to choose split thresholds.
    counties = {f"C{n}": weekly_demand(100 + n, 660, seed=n) for n in range(20)}
    train_df = materialize(build_supervised_rows(daily_series_frame(spark, **counties)))
    predictions = []
    for cores in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = regressors.fit(Forest(trees=3, depth=3), train_df.repartition(cores))
        predictions.append(
            regressors.predict(train_df, model).select("county", "ds", "prediction")
        )

    assert_rows_equal(*predictions)


def test_all_regressors_fit_single_training_row(rows):
    single_row_df = materialize(rows.limit(1))
    for regressor in (Linear(), Forest(trees=2), Boosted(trees=2)):
        predicted = regressors.predict(
            single_row_df, regressors.fit(regressor, single_row_df)
        ).first()
        assert predicted.prediction == pytest.approx(predicted.target_y)


def test_feature_importances_sum_to_one_and_are_zero_for_constant_feature(rows):
    importances = regressors.feature_importances(
        Forest(trees=5, depth=3), rows, FEATURES
    )

    assert sum(importances.values()) == pytest.approx(1)
    assert importances["year"] == 0 == min(importances.values())


def test_trials_sharing_a_fitted_model_match_standalone_scores(rows):
    candidates = [Boosted(trees=3, depth=2), Boosted(trees=2, depth=2)]
    result = (
        cross_validate(rows, candidates, folds=2)
        .where("trial = 2 AND fold = 2")
        .first()
    )

    blocks_df = with_time_blocks(rows, folds=2)
    train_df = blocks_df.where("block < 2")
    test_df = blocks_df.where("block = 2")
    standalone = regressors.predict(
        test_df, regressors.fit(candidates[1], train_df)
    ).toPandas()
    training_mean = train_df.agg(F.avg("target_y")).first()[0]
    assert (result.train_rows, result.test_rows) == (train_df.count(), len(standalone))
    assert result.rmse == pytest.approx(
        rmse(standalone.target_y, standalone.prediction)
    )
    assert result.baseline_rmse == pytest.approx(
        rmse(standalone.target_y, [training_mean] * len(standalone))
    )


def test_search_space_samples_distinct_candidates_deterministically():
    candidates = SearchSpace().draw(50, seed=42)

    assert (
        len(set(candidates)) == 50
        and candidates == SearchSpace().draw(50, seed=42)
        and Boosted() in candidates
    )


def test_seasonal_model_extrapolates_piecewise_trend_and_both_seasonalities(spark):
    n = np.arange(3 * 365 + 60)
    y_true = (
        500
        + 0.1 * n
        + 0.5 * np.maximum(n - 500, 0)
        + 80 * np.sin(2 * np.pi * n / 365.25)
        + 40 * (n % 7 == 4)
    )
    history = (y_true + np.random.default_rng(0).normal(0, 10, len(n)))[:-60]
    train_df = daily_series_frame(
        spark, planted=history, single=[5], pair=[5, 7], silent=[0] * 30
    )
    models = materialize(seasonal.fit_counties(train_df, seasonal.Seasonal()))

    scoring_df = daily_series_frame(
        spark, planted=y_true, single=y_true, pair=y_true, silent=y_true
    )
    forecasts = seasonal.predict(
        scoring_df.where(F.col("ds") >= day(len(history))), models
    ).toPandas()
    county_forecast = forecasts[forecasts.county == "planted"]
    assert rmse(county_forecast.y, county_forecast.yhat) < 5
    assert (
        set(forecasts.county) == {"planted", "pair", "silent"}
        and np.isfinite(forecasts.yhat).all()
    )
    assert (
        dict(collect_sorted_rows(models, "county", "status"))["single"]
        == "fewer than two rows"
    )
    assert set(
        collect_sorted_rows(
            seasonal.fitted(models).select(F.size("waves"), "converged")
        )
    ) == {(10 + 3, True)}


def test_fit_reports_non_convergence_when_stopped_by_max_steps(spark):
    seasonal_models = seasonal.fit_counties(
        daily_series_frame(spark, alder=weekly_demand(100, 60)),
        seasonal.Seasonal(max_steps=1),
    )
    sales_rows = [
        {"store_no": str(n % 5), "im_desc": str(n % 7), "sales_dollars": float(n * n)}
        for n in range(30)
    ]
    lines = prepare_lines_for_scoring(sales_frame(spark, *sales_rows))
    line_models = (
        line_value.fit(line_value.LineValue(max_steps=steps), lines)
        for steps in (1, 1000)
    )

    assert seasonal_models.first().converged is False and list(
        map(regressors.has_converged, line_models)
    ) == [False, True]


def test_seasonal_forecast_recovers_components_and_has_expected_interval_coverage(
    spark,
):
    n = np.arange(4 * 365)
    components = {
        "trend": 500 + 0.1 * n,
        "yearly": 80 * np.sin(2 * np.pi * n / 365.25),
        "weekly": 10.0 * (n % 7 - 3),
    }
    series_df = daily_series_frame(
        spark,
        planted=sum(components.values())
        + np.random.default_rng(0).normal(0, 10, len(n)),
    )
    models = materialize(
        seasonal.fit_counties(
            series_df.where(F.col("ds") < day(3 * 365)), seasonal.Seasonal()
        )
    )
    last_year = (
        seasonal.predict_with_components(
            series_df.where(F.col("ds") >= day(3 * 365)), models
        )
        .toPandas()
        .sort_values("ds")
    )

    for name, expected in components.items():
        assert rmse(expected[-365:], last_year[name]) < 2.5
    assert last_year.y.between(
        last_year.yhat_lower, last_year.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.06)


def test_prediction_interval_width_matches_changepoint_simulation(spark):
    zigzag = 1000 + 3 * np.abs(np.arange(300) % 100 - 50)
    models = materialize(
        seasonal.fit_counties(
            daily_series_frame(spark, zigzag=zigzag), seasonal.Seasonal()
        )
    )
    scoring_df = create_literal_df(
        spark, [("zigzag", day(299 + 200))], "county string, ds date"
    )
    forecast = seasonal.predict_with_components(
        scoring_df, models, coverage=0.6827
    ).first()
    model = models.first()

    rng = np.random.default_rng(0)
    shape = (20_000, 200)
    slope_changes = rng.laplace(
        0, np.mean([abs(changepoint.change) for changepoint in model.bends]), shape
    )
    trend_deviations = (
        (slope_changes * (rng.random(shape) < len(model.bends) / 299))
        .cumsum(axis=1)
        .sum(axis=1)
    )
    expected_std = np.hypot(
        trend_deviations.std(),
        model.error_percentiles[84] * (model.typical_size + abs(forecast.yhat)),
    )
    assert forecast.yhat_upper - forecast.yhat == pytest.approx(expected_std, rel=0.03)


def test_backtest_does_not_leak_data_after_forecast_origin(spark):
    series_df = daily_series_frame(
        spark, jumps=[10] * 41 + [1000] * 19, stops=[5] * 42, single=[1]
    )
    backtest_df = seasonal.backtest(
        series_df, seasonal.Seasonal(), [day(0), day(20), day(40)], days=2
    )

    assert collect_sorted_rows(
        backtest_df.select(
            "county", "origin", "days_ahead", "y", F.round("yhat", 2), "mean_so_far"
        )
    ) == [
        ("jumps", day(20), 1, 10, 10, 10),
        ("jumps", day(20), 2, 10, 10, 10),
        ("jumps", day(40), 1, 1000, 10, 10),
        ("jumps", day(40), 2, 1000, 10, 10),
        ("stops", day(20), 1, 5, 5, 5),
        ("stops", day(20), 2, 5, 5, 5),
        ("stops", day(40), 1, 5, 5, 5),
    ]


def test_arima_outperforms_seasonal_naive_and_uses_it_as_fallback(spark):
    pattern = np.resize([10.0, 30, 50, 20, 90, 0, 5], 330)
    noisy = pattern[:300] + np.random.default_rng(0).normal(0, 10, 300)
    train_df = daily_series_frame(
        spark,
        noisy=noisy,
        exact=pattern[:300],
        short=pattern[:14],
        huge=np.resize([1e200, -1e200], 50),
    )
    models = {
        row.county: row for row in arima.fit_counties(train_df, arima.Arima()).collect()
    }

    assert rmse(pattern[300:], models["noisy"].forecast) < 0.5 * rmse(
        pattern[300:], np.resize(noisy[-7:], 30)
    )
    assert models["exact"].forecast == pytest.approx(pattern[300:])
    assert (models["short"].status, models["short"].forecast) == (
        "too few days",
        list(pattern[:30]),
    )
    assert (
        models["huge"].status != "fitted" and np.isfinite(models["huge"].forecast).all()
    )


@pytest.mark.parametrize(
    "counties",
    [
        {
            "A": weekly_demand(1e6, 90),
            "B": weekly_demand(50, 31, seed=1),
            "short": weekly_demand(9, 30),
        },
        {"constant": [250.0] * 60},
        {"two_equations": weekly_demand(800, 32)},
    ],
    ids=["determined", "collinear", "underdetermined"],
)
def test_recursive_forecast_matches_numpy_reference(spark, counties):
    equations = [(y, n) for y in counties.values() for n in range(30, len(y))]
    design_matrix = [[1, *(y[n - lag] for lag in LAGS)] for y, n in equations]
    weights = np.linalg.lstsq(design_matrix, [y[n] for y, n in equations], rcond=None)[
        0
    ]
    expected = []
    for values in (list(y) for y in counties.values() if len(y) > 30):
        for _ in range(30):
            values.append(weights @ [1, *(values[-lag] for lag in LAGS)])
        expected.extend(values[-30:])

    train_df = daily_series_frame(spark, **counties)
    forecasts = collect_sorted_rows(
        autoregression.forecast(train_df, autoregression.fit(train_df), days=30)
    )
    assert [yhat for *_, yhat in forecasts] == pytest.approx(expected, rel=1e-7)
    assert all(
        ds == day(len(counties[county]) - 1 + day_no)
        for county, day_no, ds, _ in forecasts
    )


def test_line_value_model_combines_store_and_product_effects_and_handles_unseen_values(
    spark,
):
    def make_lines(*rows):
        return prepare_lines_for_scoring(sales_frame(spark, *rows))

    sales_rows = [
        ("small", "GIN", 100.0),
        ("small", "RUM", 300.0),
        ("large", "GIN", 1000.0),
        ("large", "GIN", -1000.0),
    ]
    train_df = make_lines(
        *(
            {"store_no": store, "im_desc": item, "sales_dollars": usd}
            for store, item, usd in sales_rows * 100
        )
    )
    model = line_value.fit(line_value.LineValue(), train_df)

    scoring_df = make_lines(
        {"store_no": "large", "im_desc": "RUM"}, {"store_no": "new", "pack": 99}
    )
    predicted = line_value.predict(scoring_df, model)
    (_, unseen_pair), (_, unseen_store) = collect_sorted_rows(
        predicted, "line_id", "predicted_sales_dollars"
    )
    assert unseen_pair == pytest.approx(3000, rel=0.1)
    assert 100 < unseen_store < 1000
