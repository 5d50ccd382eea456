"""Training jobs that fit, evaluate and save models from invoice lines.

A boosted or seasonal model is also registered as the latest for its experiment. The linear and random forest models
are baselines, used for scoring only if ``ModelRegistry.promote_best`` selects them.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.models import regressors, seasonal
from salescast.models.registry import Model, ModelRegistry, Run
from salescast.models.regressors import LABEL, Boosted, Forest, Linear, Regressor
from salescast.models.report import compute_split_metrics
from salescast.models.seasonal import Seasonal
from salescast.operators.series import (
    FEATURES,
    HORIZON,
    aggregate_daily_dollars,
    aggregate_daily_sales,
    build_supervised_rows,
)
from salescast.operators.splits import (
    TRAIN,
    TRAIN_FRACTION,
    VALIDATION,
    find_cutoff,
    evaluate_mean_baseline,
    only,
    with_split,
)
from salescast.plans.splits import export_validation_rows
from salescast.runtime import map_concurrently, materialize
from salescast.sources.inputs import read_invoice_lines, read_warehouse_lines
from salescast.sources.store import TableStore

log = logging.getLogger(__name__)

# Experiment names. Each experiment tracks its own latest model.
FORECAST_EXPERIMENT = "county_forecast"
SAME_DAY_EXPERIMENT = "county_same_day"
SEASONAL_EXPERIMENT = "county_seasonal"

Method = Regressor | Seasonal


@dataclass(frozen=True)
class Task:
    """Settings for forecasting sales ``horizon`` rows ahead, training on the first ``train_share`` of ``period``."""

    horizon: int = HORIZON
    period: DateRange = TRAINING_PERIOD
    train_share: float = TRAIN_FRACTION


@dataclass(frozen=True)
class TrainingSet:
    """A task's labeled rows, each assigned to a ``split``, and the ``features`` to train on."""

    task: Task
    rows: DataFrame
    cutoff: date | None
    features: Sequence[str] = FEATURES

    @classmethod
    def of(cls, sales: DataFrame, task: Task = Task()) -> "TrainingSet":
        return cls.of_series(aggregate_daily_dollars(sales, task.period), task)

    @classmethod
    def of_series(cls, daily: DataFrame, task: Task = Task()) -> "TrainingSet":
        """Build a training set from a daily series that covers at least the task's period."""
        labeled_df = materialize(
            build_supervised_rows(
                daily.filter(task.period.contains("ds")), task.horizon
            )
        )
        cutoff = find_cutoff(labeled_df, train_share=task.train_share)
        return cls(task, with_split(labeled_df, cutoff), cutoff)

    @property
    def train(self) -> DataFrame:
        return only(self.rows, TRAIN)

    def start_run(self, method: Method) -> Run:
        run = Run.start(get_experiment_name(method, self.task), method)
        return run.with_settings(**asdict(self.task), cutoff=self.cutoff)


@dataclass(frozen=True)
class FitResult:
    """A fitted model (``None`` if there was too little training data), with its run and predictions."""

    run: Run
    model: Model | None
    predictions: DataFrame


def get_experiment_name(method: Method, task: Task) -> str:
    if isinstance(method, Seasonal):
        return SEASONAL_EXPERIMENT
    return FORECAST_EXPERIMENT if task.horizon else SAME_DAY_EXPERIMENT


def fit_and_evaluate(data: TrainingSet, method: Method) -> FitResult:
    """Fit on the training rows and evaluate both splits against the model's target column."""
    if isinstance(method, Seasonal):
        return _fit_per_county(data, method)
    run = data.start_run(method).with_settings(features=data.features)
    model = regressors.fit(method, data.train, data.features)
    run = run.with_convergence(regressors.has_converged(model))
    predictions = materialize(regressors.predict(data.rows, model))
    return FitResult(
        run.with_metrics(compute_split_metrics(predictions, LABEL, "prediction")),
        model,
        predictions,
    )


def train(
    store: TableStore, sales: DataFrame, method: Method = Boosted(), task: Task = Task()
) -> FitResult:
    """Run the training job: build the features, export the validation rows, fit, evaluate and publish."""
    data = TrainingSet.of_series(aggregate_daily_sales(sales, task.period), task)
    export_validation_rows(store, data.rows, data.cutoff)
    fit = fit_and_evaluate(data, method)
    ModelRegistry(store).publish(fit.run, fit.model, as_latest=not _is_baseline(method))
    return fit


def retrain_weeks(
    store: TableStore,
    sales: DataFrame,
    run_dates: Sequence[date],
    method: Method = Boosted(),
    task: Task = Task(),
) -> None:
    """Train one model per run date, on the invoice lines dated before it.

    Run dates already recorded for this model type and horizon are skipped. Pending weeks share a single scan of the
    invoice lines, are fitted concurrently and are published in date order. A backfilled week does not replace
    a newer week's model as the latest.
    """
    recorded_dates = {
        row.run_date
        for row in _read_weekly_runs(store, method, task).select("run_date").collect()
    }
    pending_dates = sorted(set(run_dates) - recorded_dates)
    if not pending_dates:
        return
    daily = materialize(
        aggregate_daily_dollars(sales, task.period.before(pending_dates[-1]))
    )

    def fit_week(run_date: date) -> FitResult:
        data = TrainingSet.of_series(
            daily, replace(task, period=task.period.before(run_date))
        )
        fit = fit_and_evaluate(data, method)
        run = replace(
            fit.run, run_id=f"{_weekly_prefix(method, task)}{run_date}"
        ).with_settings(run_date=run_date)
        for split, row_count, baseline_rmse in evaluate_mean_baseline(
            data.rows
        ).collect():
            run = run.with_metrics(
                {f"{split}_rows": row_count, f"{split}_baseline_rmse": baseline_rmse}
            )
        return replace(fit, run=run)

    for run_date, fit in zip(
        pending_dates,
        map_concurrently(store.spark, fit_week, pending_dates),
        strict=True,
    ):
        is_latest = all(run_date > recorded_date for recorded_date in recorded_dates)
        ModelRegistry(store).publish(
            fit.run, fit.model, as_latest=is_latest and not _is_baseline(method)
        )


def get_weekly_history(
    store: TableStore, method: Method = Boosted(), task: Task = Task()
) -> DataFrame:
    """Return the weekly runs for this model type and horizon, flagging the latest and best (lowest validation RMSE)."""
    weekly_runs = _read_weekly_runs(store, method, task).selectExpr(
        "run_date",
        "CAST(coalesce(metrics.train_rows, 0) AS bigint) AS train_rows",
        "CAST(coalesce(metrics.validation_rows, 0) AS bigint) AS validation_rows",
        "metrics.validation_baseline_rmse AS baseline_rmse",
        "metrics.validation_rmse AS validation_rmse",
    )
    run_date = F.col("run_date")
    rmse = F.col("validation_rmse")
    latest_date = weekly_runs.agg(F.max(run_date)).scalar()
    best_date = (
        weekly_runs.filter(rmse.isNotNull())
        .agg(F.max_by(run_date, F.struct(-rmse, run_date)))
        .scalar()
    )
    return weekly_runs.withColumns(
        {
            "is_latest": run_date == latest_date,
            "is_best": run_date.eqNullSafe(best_date),
        }
    )


def train_boosted_forecaster(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    method: Boosted = Boosted(),
) -> DataFrame:
    """Train the default model, boosted trees for county sales 30 rows ahead, and return its predictions."""
    return _train_forecaster(spark, data_dir, store_dir, method)


def linear_baseline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train the linear baseline that other models should outperform, and return its predictions."""
    return _train_forecaster(spark, data_dir, store_dir, Linear())


def forest_forecaster(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    method: Forest = Forest(),
) -> DataFrame:
    """Train a random forest for county sales 30 rows ahead, and return its predictions."""
    return _train_forecaster(spark, data_dir, store_dir, method)


def train_boosted_same_day(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    method: Boosted = Boosted(),
) -> DataFrame:
    """Train boosted trees on the stored invoice lines to predict same-day sales, and return their predictions."""
    fit = train(
        TableStore(spark, store_dir),
        read_invoice_lines(spark, data_dir),
        method,
        Task(horizon=0),
    )
    return fit.predictions.select("county", "ds", "split", "y", "prediction")


def train_seasonal_forecaster(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a trend and seasonality model per county on warehouse lines, and return its validation forecasts."""
    fit = train(
        TableStore(spark, store_dir), read_warehouse_lines(spark, data_dir), Seasonal()
    )
    return only(fit.predictions, VALIDATION).select("county", "ds", "y", "yhat")


def train_seasonal_from_base(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train per-county seasonal models on the stored invoice lines, and validate them up to each county's last day."""
    fit = train(
        TableStore(spark, store_dir),
        read_invoice_lines(spark, data_dir),
        Seasonal(),
        Task(horizon=0),
    )
    return only(fit.predictions, VALIDATION).select("county", "ds", "y", "yhat")


def weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_dates: Sequence[date] = (date(2025, 12, 21), date(2025, 12, 28)),
    method: Regressor = Boosted(),
) -> DataFrame:
    """Retrain the default model as of each run date, keep every version and return the weekly history."""
    store = TableStore(spark, store_dir)
    retrain_weeks(store, read_warehouse_lines(spark, data_dir), run_dates, method)
    return get_weekly_history(store, method)


def _is_baseline(method: Method) -> bool:
    return isinstance(method, Linear | Forest)


def _weekly_prefix(method: Method, task: Task) -> str:
    return f"weekly_{get_experiment_name(method, task)}_{method.kind}_{task.horizon}_"


def _read_weekly_runs(store: TableStore, method: Method, task: Task) -> DataFrame:
    runs = (
        ModelRegistry(store)
        .runs()
        .filter(F.col("run_id").startswith(_weekly_prefix(method, task)))
    )
    return runs.withColumn(
        "run_date", F.get_json_object("settings", "$.run_date").cast("date")
    )


def _fit_per_county(data: TrainingSet, method: Seasonal) -> FitResult:
    run = data.start_run(method)
    models = materialize(seasonal.fit_counties(data.train, method))
    status_counts = (
        models.groupBy("status")
        .agg(F.count("*"), F.count_if(~F.col("converged")))
        .collect()
    )
    counties_by_status = {status: count for status, count, _ in status_counts}
    run = run.with_convergence(
        not any(unconverged_count for *_, unconverged_count in status_counts)
    )
    for status, count in counties_by_status.items():
        if status != seasonal.FITTED:
            log.warning(
                "Skipped %d counties (%s); the saved coefficients name them",
                count,
                status,
            )

    predictions = seasonal.predict(data.rows, models)
    run = run.with_settings(counties=counties_by_status).with_metrics(
        compute_split_metrics(predictions, "y", "yhat")
    )
    return FitResult(
        run, models if seasonal.FITTED in counties_by_status else None, predictions
    )


def _train_forecaster(
    spark: SparkSession, data_dir: str, store_dir: str | None, method: Regressor
) -> DataFrame:
    fit = train(
        TableStore(spark, store_dir), read_warehouse_lines(spark, data_dir), method
    )
    return fit.predictions.select("county", "ds", "split", LABEL, "prediction")
