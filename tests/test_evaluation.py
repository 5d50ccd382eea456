import random
from datetime import datetime

import pytest

from salescast.functions.metrics import error_metrics
from salescast.models.registry import ModelRegistry, Run
from salescast.models.report import format_training_report
from salescast.models.seasonal import Seasonal
from salescast.operators import evaluation
from salescast.plans.evaluation import prediction_errors, run_metrics_log
from salescast.runtime import create_literal_df
from salescast.tables import PREDICTIONS
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(100, 110), (200, 180), (0, 10), (-50, -40)],
            (13.2288, 12.5, 0.9810, 13.3333, 60.5681),
        ),
        ([(0, 0), (0, 0)], (0, 0, 1, None, None)),
        ([(0.1, 0.1), (0.1, 0.3)], (0.1414, 0.1, 0, 100, 50)),
        ([(4, 2)], (2, 2, None, 50, 66.6667)),
    ],
    ids=["mixed", "all zero", "constant", "single"],
)
def test_error_metrics(spark, pairs, expected):
    actual = (
        create_literal_df(spark, pairs, "y double, yhat double")
        .agg(*error_metrics("y", "yhat"))
        .first()
    )

    assert tuple(actual) == pytest.approx(expected, abs=1e-4)


def test_overfitting_check_requires_train_and_validation_metrics(spark):
    metrics = create_literal_df(
        spark,
        [
            (1, "train", 5, 0.9),
            (1, "validation", 4, 0.7),
            (2, "train", 5, 0.5),
            (2, "validation", 4, 0.45),
            (3, "validation", 4, 0.1),
        ],
        "run_id bigint, split string, pair_count bigint, r2 double",
    )

    report = evaluation.overfitting(metrics)
    assert collect_sorted_rows(report, "run_id", "train_pairs", "is_overfit") == [
        (1, 5, True),
        (2, 5, False),
        (3, 0, None),
    ]


@pytest.mark.parametrize(("mode", "best"), [("min", 2), ("max", 3)])
def test_selects_later_run_when_scores_tie_at_four_decimals(spark, mode, best):
    scores = {1: 1.00001, 2: 1.00002, 3: 7.0, 4: 5.0}
    runs = create_literal_df(
        spark,
        [
            ("demand", run_id, datetime(2024, 1, 1), score)
            for run_id, score in scores.items()
        ],
        "experiment string, run_id bigint, started_at timestamp_ntz, score double",
    )

    selected = evaluation.select_best_and_latest_runs(runs, "score", mode).first()
    assert (selected.candidates, selected.best.run_id, selected.latest.run_id) == (
        4,
        best,
        4,
    )


@pytest.mark.parametrize(("mode", "sign"), [("min", 1), ("max", -1)])
def test_version_history_contains_runs_that_beat_all_earlier_runs(spark, mode, sign):
    rng = random.Random(0)
    scores = [
        None,
        *(base_score + noise for base_score in range(200) for noise in (0.0, 0.00001)),
    ]
    runs = [
        (
            rng.choice("aaab"),
            datetime(2024, 1, rng.randint(1, 9)),
            run_id,
            rng.choice(scores),
        )
        for run_id in range(600)
    ]
    expected, losses = [], {"a": [], "b": []}
    for experiment, _, run_id, score in sorted(runs):
        if score is not None and all(
            sign * round(score) < loss for loss in losses[experiment]
        ):
            losses[experiment].append(sign * round(score))
            expected.append((experiment, len(losses[experiment]), run_id))

    candidates = create_literal_df(
        spark,
        runs,
        "experiment string, started_at timestamp_ntz, run_id bigint, score double",
    )
    versions = evaluation.build_version_history(candidates, "score", mode, slices=7)
    assert collect_sorted_rows(versions, "experiment", "version", "run_id") == expected


def test_registry_promotes_best_saved_model_per_experiment(spark, store):
    registry = ModelRegistry(store)
    for experiment, error in (("demand", 2), ("other", 1), ("demand", 3)):
        run = Run.start(experiment, Seasonal()).with_metrics({"validation_rmse": error})
        registry.publish(run, spark.range(error))

    assert (
        registry.best("demand") is None
        and registry.promote_best("demand")["value"] == 2
    )
    registry.publish(
        Run.start("demand", Seasonal()).with_metrics({"validation_rmse": 3}),
        spark.range(4),
    )
    assert registry.best("demand").model.count() == 2

    registry.promote_best("demand", mode="max")
    assert registry.best("demand").run == registry.latest("demand").run
    assert (
        registry.promote_best("unknown") is None
        and registry.promote_best("demand", changepoints=1) is None
    )


def test_ranks_by_absolute_correlation_then_name_with_constants_last(spark):
    df = create_literal_df(
        spark,
        [(0.1, 1, -1, 0, 1), (0.1, 2, -2, 5, 2), (0.1, 3, -3, 0, 3)],
        "constant double, up int, down int, apart int, label double",
    )

    ranking = evaluation.rank_by_correlation(
        df, ["constant", "up", "down", "apart"], "label"
    )
    assert_rows_equal(
        ranking,
        [("down", -1.0, 1), ("up", 1.0, 2), ("apart", 0.0, 3), ("constant", None, 4)],
    )


def test_run_metrics_log_is_idempotent(spark, data_dir, store):
    run_metrics_log(spark, data_dir, str(store.root))
    metrics = run_metrics_log(spark, data_dir, str(store.root))

    logged_runs = ModelRegistry(store).runs().collect()
    assert sorted(int(run.run_id) for run in logged_runs) == sorted(
        {run_id for (run_id,) in collect_sorted_rows(metrics, "run_id")}
    )
    assert all("overfitting_score" in run.metrics for run in logged_runs)


def test_batch_scoring_is_idempotent(spark, data_dir, store):
    first_result = collect_sorted_rows(
        prediction_errors(spark, data_dir, str(store.root))
    )

    assert (
        collect_sorted_rows(prediction_errors(spark, data_dir, str(store.root)))
        == first_result
    )
    assert len(set(collect_sorted_rows(store.read(PREDICTIONS), "id"))) == len(
        first_result
    )


def test_report_assesses_overfitting_only_when_score_is_present():
    assert "is overfitting" in format_training_report(
        "run", "boosted", {"overfitting_score": 0.11}
    )
    assert "no sign" in format_training_report(
        "run", "boosted", {"overfitting_score": 0.1}
    )
    assert "overfitting" not in format_training_report(
        "run", "seasonal", {"validation_rmse": 1234.5}
    )
