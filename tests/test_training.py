"""End-to-end training and serving tests on a few counties with synthetic weekly seasonality."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from salescast.cli import main
from salescast.models import regressors
from salescast.models.registry import RUNS, ModelRegistry
from salescast.models.regressors import Boosted, Forest, Linear
from salescast.models.seasonal import Seasonal
from salescast.operators.series import FEATURES, HISTORY_FEATURES
from salescast.plans import enriched, forecasting, model_selection, serving, training
from salescast.runtime import create_literal_df
from salescast.schemas import PAYLOAD_FIELDS
from salescast.sources.inputs import input_path, read_warehouse_lines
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

HOLIDAYS_SCHEMA = "holiday_date date, holiday_name string"
SMALL_BOOSTER = Boosted(trees=3, depth=3)
SMALL_SPACE = model_selection.SearchSpace(
    (1, 2), ((1, 0.1), (3, 0.1)), incumbent=Boosted(trees=1, depth=1)
)


@pytest.fixture
def planted(spark, tmp_path):
    counties = {
        "ALDER": weekly_demand(100, 200),
        "BIRCH": weekly_demand(1000, 200, seed=1),
        "CEDAR": [5],
    }
    return write_input_tables(
        tmp_path / "data", warehouse_lines=warehouse_frame(spark, counties)
    )


def test_interrupted_training_preserves_previous_model(
    spark, planted, store, stop_before_publishing
):
    source_args = [
        "--format",
        "parquet",
        "--option",
        f"path={input_path(planted, 'warehouse_lines')}",
    ]
    assert (
        main(
            [
                "train",
                "--store",
                str(store.root),
                "--model",
                "seasonal",
                "--horizon",
                "7",
                *source_args,
            ],
            spark,
        )
        == 0
    )

    stop_before_publishing(
        lambda: training.train(store, read_warehouse_lines(spark, planted), Seasonal()),
        RUNS.name,
    )
    assert (
        ModelRegistry(store)
        .latest(training.SEASONAL_EXPERIMENT)
        .run.settings["horizon"]
        == 7
    )
    assert ModelRegistry(store).runs().count() == 1


def test_weekly_retrain_uses_only_past_data_and_is_idempotent(spark, planted, store):
    def retrain(*offsets):
        return training.weekly_retrain(
            spark, planted, str(store.root), [day(n) for n in offsets], SMALL_BOOSTER
        )

    retrain(10, 160)
    runs = retrain(160, 170).orderBy("run_date").collect()

    assert [(run.train_rows, run.validation_rows, run.is_latest) for run in runs] == [
        (0, 0, False),
        (160, 40, False),
        (176, 44, True),
    ]
    assert runs[0].validation_rmse is None and all(
        run.validation_rmse < run.baseline_rmse for run in runs[1:]
    )
    assert [run for run in runs if run.is_best] == [
        min(runs[1:], key=lambda run: run.validation_rmse)
    ]


def test_comparison_records_every_model_and_saves_the_best(spark, planted, store):
    candidates = (Linear(), Forest(trees=3, depth=1), Boosted(trees=1, depth=4))
    results = model_selection.model_comparison(
        spark, planted, str(store.root), candidates
    ).collect()

    assert len(results) == 6 and all(row.rmse < row.baseline_rmse for row in results)
    assert [row.model_type for row in results if row.is_best] == ["boosted", "boosted"]
    runs_df = (
        ModelRegistry(store).runs().select("model_type", F.isnotnull("model_folder"))
    )
    assert collect_sorted_rows(runs_df) == [
        ("boosted", True),
        ("forest", False),
        ("linear", False),
    ]
    assert (
        ModelRegistry(store).latest(training.FORECAST_EXPERIMENT) is None
        and Boosted() in model_selection.CANDIDATE_MODELS
    )


def test_model_types_share_run_date_and_baselines_do_not_replace_serving_model(
    spark, planted, store
):
    registry = ModelRegistry(store)
    sales = read_warehouse_lines(spark, planted)
    for model_config in (SMALL_BOOSTER, Seasonal(), Linear(), Seasonal()):
        training.retrain_weeks(store, sales, [day(160)], model_config)
    training.forest_forecaster(
        spark, planted, str(store.root), Forest(trees=2, depth=2)
    )

    assert collect_sorted_rows(registry.runs(), "model_type") == [
        ("boosted",),
        ("forest",),
        ("linear",),
        ("seasonal",),
    ]
    serving_run = registry.latest(training.FORECAST_EXPERIMENT).run
    assert (serving_run.model_type, serving_run.settings["partitions"]) == (
        "boosted",
        regressors.PARTITIONS,
    )


def test_scoring_uses_best_model_instead_of_latest(spark, planted, store):
    candidates = (
        Linear(),
        Forest(trees=5, depth=6, leaf_rows=1),
        Boosted(trees=1, depth=1),
    )
    scored = forecasting.best_model_scoring(
        spark, planted, str(store.root), candidates
    ).toPandas()
    labelled = scored.dropna()
    rmse_by_model = scored.iloc[0][["linear_rmse", "forest_rmse", "boosted_rmse"]]

    assert (len(scored), len(labelled), set(scored.best_model_type)) == (
        56 + 60,
        56,
        {"forest"},
    )
    assert rmse(labelled.target_y, labelled.forecast) == pytest.approx(
        rmse_by_model.min()
    )
    best_run = ModelRegistry(store).best(training.FORECAST_EXPERIMENT).run
    assert set(
        collect_sorted_rows(store.read(forecasting.BEST_MODEL_FORECASTS), "run_id")
    ) == {(best_run.run_id,)}

    assert main(["promote", f"--store={store.root}", "--mode=max"], spark) == 0
    scoring_args = [
        "run",
        "score_latest_days",
        f"--data={planted}",
        f"--store={store.root}",
        "--score-with=best",
    ]
    assert main(scoring_args, spark) == 0
    worst_run = ModelRegistry(store).runs().where("model_type = 'boosted'").first()
    assert set(
        collect_sorted_rows(store.read(forecasting.LATEST_DAY_FORECASTS), "run_id")
    ) == {(worst_run.run_id,)}


def test_enriched_forecaster_selects_holiday_feature_and_saves_scoring_artifacts(
    spark, store, tmp_path
):
    holidays = [n for n in range(230) if n * n % 31 < 5]
    lines = [
        {
            "county_fips_code": code,
            "ordered_on": day(n),
            "sales_dollars": level * (n % 2 + 9.0 * (n - 30 in holidays)),
        }
        for code, level in (("001", 100), ("003", 120))
        for n in range(230)
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        invoice_lines=sales_frame(spark, *lines),
        population_estimates=population_frame(spark, {"estimate": 500}),
        holiday_calendar=create_literal_df(
            spark, [(day(n), "Feast") for n in holidays], HOLIDAYS_SCHEMA
        ),
    )
    search = model_selection.RandomSearch(trials=4, folds=2, space=SMALL_SPACE)
    predictions = enriched.train_enriched_forecaster(
        spark, data_dir, str(store.root), 5, search
    ).toPandas()
    saved_model = ModelRegistry(store).latest(enriched.ENRICHED_EXPERIMENT)
    candidates = store.read(enriched.FEATURE_CANDIDATES)

    assert (
        len(predictions) == 2 * 170 and saved_model.run.metrics["validation_r2"] > 0.9
    )
    assert set(predictions.selected_features) == {
        ",".join(saved_model.run.settings["features"])
    }
    assert (candidates.count(), candidates.where("is_selected").count()) == (31, 5)
    assert (
        "is_holiday" in saved_model.run.settings["features"]
        and saved_model.lookups["county_statistics"].count() == 2
    )
    too_many_folds = model_selection.RandomSearch(
        trials=4, folds=200, space=SMALL_SPACE
    )
    assert enriched.train_enriched_forecaster(
        spark, data_dir, search=too_many_folds
    ).isEmpty()


def test_learning_curve_starts_at_baseline_rmse_and_decreases(spark, planted):
    curve = model_selection.boosting_learning_curve(spark, planted, SMALL_BOOSTER)
    train_metrics = curve.where("split = 'train'").orderBy("round_no").collect()
    rmse_by_round = [row.rmse for row in train_metrics]

    assert curve.count() == 8
    assert rmse_by_round[0] == train_metrics[
        0
    ].baseline_rmse and rmse_by_round == sorted(rmse_by_round, reverse=True)


def test_feature_selection_stores_only_selected_features(spark, planted, store):
    ranking = model_selection.feature_importance_selection(
        spark, planted, str(store.root), keep=3
    )

    top_features = [
        feature
        for _, feature in collect_sorted_rows(
            ranking.where("is_selected"), "feature_rank", "feature"
        )
    ]
    assert ranking.count() == len(FEATURES)
    assert store.read(model_selection.SELECTED_TRAINING_ROWS).columns == [
        "county",
        "ds",
        "split",
        *top_features,
        "target_y",
    ]


def test_stream_scoring_deduplicates_payloads_and_matches_batch_scoring(
    spark, planted, store, tmp_path
):
    def make_record(level, **fields):
        return (
            dict.fromkeys(FEATURES, 1) | dict.fromkeys(HISTORY_FEATURES, level) | fields
        )

    def score_messages(messages):
        payloads = [
            {"payload_id": key, "body": json.dumps({"features": messages[key]})}
            for key in messages
        ]
        write_input_tables(
            tmp_path / "data",
            scoring_payloads=make_frame(spark, PAYLOAD_FIELDS, payloads * 2),
        )
        return stream_payload_scoring(spark, planted, str(store.root))

    records = [
        make_record(50, county="ALDER"),
        make_record(1000, county="BIRCH"),
        make_record(1000, county="unheard of"),
    ]
    score_messages({1: records, 5: []})
    results = collect_sorted_rows(
        score_messages(
            {
                1: records,
                3: [
                    make_record(1000, bottles=7),
                    make_record(1, month=0),
                    make_record(1, day=None),
                ],
            }
        )
    )

    assert [result[:3] for result in results] == [
        (1, 1, None),
        (1, 2, None),
        (1, 3, None),
        (3, 1, None),
        (3, 2, "invalid_month"),
        (3, 3, "missing_feature"),
        (5, 0, "bad_payload"),
    ]
    low_demand, high_demand, unknown_county, missing_county, *rejected = (
        result[3] for result in results
    )
    assert (
        low_demand < high_demand
        and unknown_county == missing_county
        and rejected == [None] * 3
    )
    assert (
        collect_sorted_rows(serving.score_payloads(spark, planted, str(store.root)))
        == results
    )


@pytest.fixture
def asked(spark, tmp_path):
    """Write sales and forecast requests for three counties with 550, 200 and 1 days of history."""
    counties = {
        "ALDER": weekly_demand(100, 550),
        "BIRCH": weekly_demand(1000, 200, seed=1),
        "CEDAR": [5],
    }
    write_input_tables(
        tmp_path / "data", warehouse_lines=warehouse_frame(spark, counties)
    )
    requests = [
        (1, None, "ALDER", day(553)),
        (2, None, "ALDER", day(560)),
        (3, None, "CEDAR", day(203)),
        (4, None, "ALDER", None),
        (5, "How will Birch do from 2024-07-22?", None, None),
    ]
    schema = "request_id bigint, user_intent string, county string, start_date date"
    return write_input_tables(
        tmp_path / "data", forecast_requests=create_literal_df(spark, requests, schema)
    )


def test_outlooks_follow_weekly_seasonality_or_return_error_code(spark, asked):
    outlooks = serving.forecast_outlook(spark, asked)

    assert collect_sorted_rows(
        outlooks.where("day_no = 0"), "request_id", "error_code", "ds", "yhat"
    ) == [
        (3, "unknown_county", None, None),
        (4, "incomplete", None, None),
        (5, "incomplete", None, None),
    ]
    first, second = (
        collect_sorted_rows(outlooks.where(F.col("request_id") == n), "ds", "yhat")
        for n in (1, 2)
    )
    assert [ds for ds, _ in first] == [day(553 + n) for n in range(30)]
    assert [yhat for _, yhat in first] == pytest.approx(
        [40 + 20 * (n % 7) for n in range(30)], rel=0.05
    )
    assert first[7:] == second[:-7]


def test_assistant_answers_free_text_requests_in_natural_language(spark, asked):
    responses = {
        row.request_id: row
        for row in serving.forecast_assistant_replies(spark, asked).collect()
    }

    response = responses[5]
    assert (response.success, response.county, response.start_date) == (
        True,
        "BIRCH",
        date(2024, 7, 22),
    )
    assert (
        math.isclose(responses[1].forecast_total, 2_900, rel_tol=0.02)
        and len(response.outlook) == 30
    )
    # Use a wider tolerance: half a year of history is too short to separate yearly seasonality from trend.
    assert math.isclose(response.forecast_total, 29_000, rel_tol=0.05)
    assert all(
        phrase in response.reply
        for phrase in (f"${response.forecast_total:,.0f}", "Sunday", "rough guide")
    )
    assert (responses[4].success, responses[4].reply) == (
        False,
        "Please give a start date as YYYY-MM-DD.",
    )
    assert "too few sales on record for CEDAR" in responses[3].reply


def test_request_forecasts_score_feature_payloads_with_saved_model(spark, asked, store):
    fit = training.train(
        store, read_warehouse_lines(spark, asked), Boosted(trees=1, depth=6)
    )
    responses = {
        row.request_id: row
        for row in serving.request_forecasts(spark, asked, str(store.root)).collect()
    }
    features_df = serving.request_feature_payloads(spark, asked).where("request_id = 1")

    assert [responses[n].error_code for n in range(1, 6)] == [
        None,
        None,
        "short_history",
        "incomplete",
        None,
    ]
    assert (
        responses[1].outlook[-1]
        == regressors.predict(features_df, fit.model).first().prediction
    )
    assert responses[1].outlook[:-1] == pytest.approx(
        [40 + 20 * (n % 7) for n in range(550, 579)], rel=0.1
    )
    assert (responses[5].county, responses[5].run_id, len(responses[5].outlook)) == (
        "BIRCH",
        fit.run.run_id,
        30,
    )
    assert (
        f"${responses[5].forecast_total:,.0f}" in responses[5].reply
        and "too few sales" in responses[3].reply
    )
