"""Feature selection, model comparison and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.functions.metrics import loss_sign
from salescast.models import regressors, seasonal
from salescast.models.registry import ModelRegistry
from salescast.models.regressors import LABEL, Boosted, Forest, Linear, Regressor
from salescast.models.seasonal import Seasonal
from salescast.models.tuning import SEARCH_METRICS, SearchSpace, cross_validate
from salescast.operators.evaluation import (
    compute_errors_by_horizon,
    compute_naive_metrics,
    rank_by_correlation,
)
from salescast.operators.series import FEATURES, aggregate_daily_dollars
from salescast.operators.splits import evaluate_mean_baseline, only
from salescast.plans.splits import CV_FOLDS
from salescast.plans.training import FitResult, TrainingSet, fit_and_evaluate
from salescast.runtime import create_literal_df, map_concurrently, materialize
from salescast.sources.exports import publish_export
from salescast.sources.inputs import read_warehouse_lines
from salescast.sources.store import Table, TableStore

SELECTED_TRAINING_ROWS = Table("selected_training_rows")
SEARCH_EXPORT = "search_results"

CANDIDATE_MODELS = (Linear(), Forest(), Boosted())


@dataclass(frozen=True)
class RandomSearch:
    """Random search settings. The best trial has the lowest (``mode`` ``min``) or highest (``max``) mean ``metric``."""

    trials: int = 50
    folds: int = CV_FOLDS
    metric: str = "rmse"
    mode: str = "min"
    seed: int = 42
    space: SearchSpace = SearchSpace()


def tune(
    store: TableStore, data: TrainingSet, search: RandomSearch, export_name: str
) -> tuple[DataFrame, FitResult | None]:
    """Cross-validate on the training rows and export the results. Return them with the refitted best model, if any."""
    if search.metric not in SEARCH_METRICS:
        raise ValueError(
            f"metric must be one of {SEARCH_METRICS}, not {search.metric!r}"
        )
    mean_metric_col = f"mean_{search.metric}"
    best_first = [
        (loss_sign(search.mode) * F.col(mean_metric_col)).asc_nulls_last(),
        "trial",
    ]

    candidates = search.space.draw(search.trials, search.seed)
    results = materialize(
        cross_validate(data.train, candidates, search.folds, data.features)
    )
    best_row = results.orderBy(best_first).first()
    results = results.withColumn(
        "is_best", F.col("trial").eqNullSafe(best_row.trial if best_row else None)
    )
    publish_export(store, export_name, results.orderBy("trial", "fold"))
    if not best_row:
        return results, None
    fit = fit_and_evaluate(data, candidates[best_row.trial - 1])
    run = fit.run.with_settings(
        trials=search.trials, folds=search.folds, metric=search.metric, mode=search.mode
    )
    return results, replace(
        fit, run=run.with_metrics({f"cv_{search.metric}": best_row[mean_metric_col]})
    )


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive baselines that a trained model should outperform."""
    return compute_naive_metrics(
        TrainingSet.of(read_warehouse_lines(spark, data_dir)).rows
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with the label on the training rows."""
    return rank_by_correlation(
        TrainingSet.of(read_warehouse_lines(spark, data_dir)).train, FEATURES, LABEL
    )


def feature_importance_selection(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, keep: int = 10
) -> DataFrame:
    """Rank features by random forest importance and write the training table with only the top ``keep`` features."""
    data = TrainingSet.of(read_warehouse_lines(spark, data_dir))
    importances = regressors.feature_importances(Forest(), data.train, FEATURES)
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )

    selected_df = data.rows.select(
        "county", "ds", "split", *ranked_features[:keep], LABEL
    )
    TableStore(spark, store_dir).replace(SELECTED_TRAINING_ROWS, selected_df)
    return create_literal_df(
        spark,
        [
            (feature, importances[feature], rank, rank <= keep)
            for rank, feature in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, feature_rank int, is_selected boolean",
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    contenders: Sequence[Regressor] = CANDIDATE_MODELS,
) -> DataFrame:
    """Fit candidate models on the same split, record every run and save the model with the lowest validation RMSE.

    The currently served model is unchanged.
    """
    data = TrainingSet.of(read_warehouse_lines(spark, data_dir))
    fits = map_concurrently(
        spark, lambda method: fit_and_evaluate(data, method), contenders
    )
    validated_fits = [fit for fit in fits if "validation_rmse" in fit.run.metrics]
    best_fit = min(
        validated_fits,
        key=lambda fit: (fit.run.metrics["validation_rmse"], fit.run.model_type),
        default=None,
    )

    store = TableStore(spark, store_dir)
    with store.transaction() as txn:
        for fit in fits:
            ModelRegistry(store).record(
                txn, fit.run, fit.model if fit is best_fit else None, as_latest=False
            )

    def build_result_row(fit: FitResult, baseline: Row) -> tuple:
        error_metrics = (
            fit.run.metrics[f"{baseline.split}_{metric}"] for metric in ("rmse", "mae")
        )
        return fit.run.model_type, *baseline, *error_metrics, fit is best_fit

    return create_literal_df(
        spark,
        [
            build_result_row(fit, baseline)
            for baseline in evaluate_mean_baseline(data.rows).collect()
            for fit in fits
        ],
        "model_type string, split string, row_count bigint, baseline_rmse double, "
        "rmse double, mae double, is_best boolean",
    )


def seasonal_backtest(
    spark: SparkSession,
    data_dir: str,
    method: Seasonal = Seasonal(),
    period: DateRange = TRAINING_PERIOD,
    folds: int = 12,
    days: int = 30,
) -> DataFrame:
    """Run a rolling-origin backtest of the per-county models and return their errors by forecast horizon.

    A single split evaluates only one season, so the models are refitted for ``folds`` consecutive windows of ``days``
    days. The last window ends on the last day of ``period``, and by default the windows cover a year.
    """
    origins = [
        period.last_day - timedelta(days=days * fold) for fold in range(1, folds + 1)
    ]
    daily = materialize(
        aggregate_daily_dollars(read_warehouse_lines(spark, data_dir), period)
    )
    return compute_errors_by_horizon(seasonal.backtest(daily, method, origins, days))


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, method: Boosted = Boosted()
) -> DataFrame:
    """Compute RMSE per split and boosting round to show where overfitting begins. Round 0 is the mean baseline."""
    data = TrainingSet.of(read_warehouse_lines(spark, data_dir))
    model = regressors.fit(method, data.train)
    curve = [
        (split, num_trees, row_count, baseline_rmse, rmse)
        for split, row_count, baseline_rmse in evaluate_mean_baseline(
            data.rows
        ).collect()
        for num_trees, rmse in enumerate(
            [
                baseline_rmse,
                *regressors.rmse_by_tree_count(model, only(data.rows, split)),
            ]
        )
    ]
    schema = "split string, round_no int, row_count bigint, baseline_rmse double, rmse double"
    return create_literal_df(spark, curve, schema)


def tune_boosted_cv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trials: int = 50,
    folds: int = CV_FOLDS,
    metric: str = "rmse",
    mode: str = "min",
    seed: int = 42,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Tune the gradient boosting hyperparameters, export the results, and refit and save the best model.

    The best trial has the lowest (``mode`` ``min``) or highest (``max``) mean ``metric`` across folds. The currently
    served model is unchanged.
    """
    store = TableStore(spark, store_dir)
    data = TrainingSet.of(read_warehouse_lines(spark, data_dir))
    results, best_fit = tune(
        store,
        data,
        RandomSearch(trials, folds, metric, mode, seed, space),
        SEARCH_EXPORT,
    )
    if best_fit:
        ModelRegistry(store).publish(best_fit.run, best_fit.model, as_latest=False)
    return results.select(
        "trial",
        "fold",
        "trees",
        "depth",
        "learning_rate",
        "train_rows",
        "test_rows",
        "baseline_rmse",
        "rmse",
        "mean_rmse",
        "is_best",
    )
