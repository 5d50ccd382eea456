"""Batch forecasting jobs for county sales and invoice line values."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.models import arima, autoregression, line_value, regressors, seasonal
from salescast.models.arima import Arima
from salescast.models.line_value import LineValue
from salescast.models.registry import LATEST, ModelRegistry, Run
from salescast.models.regressors import LABEL, Regressor
from salescast.models.report import compute_split_metrics
from salescast.models.seasonal import COVERAGE, Seasonal
from salescast.operators import series
from salescast.operators.evaluation import prepare_lines_for_scoring, with_line_errors
from salescast.operators.splits import (
    TRAIN,
    VALIDATION,
    only,
    split_by_time,
    with_split,
)
from salescast.plans.model_selection import CANDIDATE_MODELS
from salescast.plans.serving import get_or_train_forecaster
from salescast.plans.training import FORECAST_EXPERIMENT, TrainingSet, fit_and_evaluate
from salescast.runtime import map_concurrently, materialize, utc_now
from salescast.sources.inputs import read_invoice_lines, read_warehouse_lines
from salescast.sources.store import Table, TableStore
from salescast.tables import PREDICTIONS

LATEST_DAY_FORECASTS = Table("latest_day_forecasts")
BEST_MODEL_FORECASTS = Table("best_model_forecasts")
ARIMA_EXPERIMENT = "county_arima"
LINE_VALUE_EXPERIMENT = "line_value"


def score_latest_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: str = LATEST,
) -> DataFrame:
    """Forecast future sales by scoring each county's latest rows, which have no labels yet.

    ``rows_ahead`` is the forecast's offset from the county's last row. ``model`` is ``latest`` or ``best``.
    """
    store = TableStore(spark, store_dir)
    daily = materialize(
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir))
    )
    forecaster = get_or_train_forecaster(store, daily, model)
    # Without a model, use a horizon of 0 so that every row has a label and nothing is scored.
    horizon = forecaster.run.settings["horizon"] if forecaster else 0

    rows_from_end = (
        F.row_number().over(Window.partitionBy("county").orderBy(F.desc("ds"))) - 1
    )
    unlabelled = series.build_feature_rows(daily, horizon).filter(F.isnull("target_y"))
    forecasts = regressors.predict(
        unlabelled, forecaster.model if forecaster else None
    ).select(
        "county",
        "ds",
        (horizon - rows_from_end).alias("rows_ahead"),
        "y_rolling_mean_30",
        F.col("prediction").alias("forecast"),
        F.lit(forecaster.run.run_id if forecaster else "").alias("run_id"),
    )
    return store.replace(LATEST_DAY_FORECASTS, forecasts).drop("run_id")


def best_model_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    candidates: Sequence[Regressor] = CANDIDATE_MODELS,
    metric: str = "rmse",
    mode: str = "min",
) -> DataFrame:
    """Register a run per candidate, promote the best run in the registry and score all days after the cutoff with it.

    The best run has the lowest (``mode`` ``min``) or highest (``max``) validation ``metric``, even if it is not the
    latest. Each row includes the candidates' validation RMSEs. The result is empty if there are no validation rows.
    """
    store = TableStore(spark, store_dir)
    registry = ModelRegistry(store)
    daily = materialize(
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir))
    )
    dataset = TrainingSet.of_series(daily)
    fits = map_concurrently(
        spark, lambda method: fit_and_evaluate(dataset, method), candidates
    )
    for fit in fits:
        # The candidates were fitted concurrently, so reset started_at to break ties in favour of the last one saved.
        registry.publish(
            replace(fit.run, started_at=utc_now()), fit.model, as_latest=False
        )
    registry.promote_best(
        FORECAST_EXPERIMENT,
        f"{VALIDATION}_{metric}",
        mode,
        horizon=dataset.task.horizon,
    )

    best = registry.best(FORECAST_EXPERIMENT)
    validation_rows = only(
        with_split(series.build_feature_rows(daily), dataset.cutoff if best else None),
        VALIDATION,
    )
    rmse_by_column = {
        f"{fit.run.model_type}_rmse": fit.run.metrics.get("validation_rmse")
        for fit in fits
    }
    forecasts = regressors.predict(
        validation_rows, best.model if best else None
    ).select(
        "county",
        "ds",
        LABEL,
        F.col("prediction").alias("forecast"),
        F.lit(best.run.model_type if best else "").alias("best_model_type"),
        *(
            F.lit(rmse).cast("double").alias(name)
            for name, rmse in rmse_by_column.items()
        ),
        F.lit(best.run.run_id if best else "").alias("run_id"),
    )
    return store.replace(BEST_MODEL_FORECASTS, forecasts).drop("run_id")


def seasonal_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    method: Seasonal = Seasonal(),
    coverage: float = COVERAGE,
) -> DataFrame:
    """Train on the first 80% of the daily series and forecast the rest, with components and prediction intervals.

    ``trend``, ``yearly`` and ``weekly`` decompose each forecast. ``yhat_lower`` and ``yhat_upper`` bound the
    prediction interval, and ``coverage`` is the fraction of actual ``y`` values expected to fall within it.
    """
    daily = split_by_time(
        materialize(
            series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir))
        )
    )
    models = materialize(seasonal.fit_counties(only(daily, TRAIN), method))
    return seasonal.predict_with_components(
        only(daily, VALIDATION).drop("split"), models, coverage
    )


def recursive_daily_forecast(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Recursively forecast each county's next ``days`` calendar days from earlier actuals and predictions."""
    daily = materialize(
        series.fill_gaps(
            series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir))
        )
    )
    return autoregression.forecast(daily, autoregression.fit(daily), days)


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    method: Arima = Arima(),
    min_days: int = 90,
) -> DataFrame:
    """Hold out each county's last days, forecast them with a per-county ARIMA model and save the models.

    Counties with fewer than ``min_days`` days of history are skipped.
    """
    run = Run.start(ARIMA_EXPERIMENT, method)
    is_held_out = F.lead("ds", method.days).over(series.county_window()).isNull()
    daily = materialize(
        series.fill_gaps(
            series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir))
        )
        .withColumn("split", F.when(is_held_out, VALIDATION).otherwise(TRAIN))
        .withColumn("span", F.count("*").over(Window.partitionBy("county")))
        .filter(F.col("span") >= min_days)
    )
    models = materialize(arima.fit_counties(only(daily, TRAIN), method))

    day_no = F.datediff("ds", "last_ds")
    forecasts = (
        only(daily, VALIDATION)
        .join(models, "county")
        .select(
            "county",
            day_no.alias("day_no"),
            "ds",
            "y",
            F.element_at("forecast", day_no).alias("yhat"),
            "split",
        )
    )
    ModelRegistry(TableStore(spark, store_dir)).publish(
        run.with_metrics(compute_split_metrics(forecasts, "y", "yhat")), models
    )
    return forecasts.drop("split")


def line_value_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    method: LineValue = LineValue(),
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """Train a sales dollars model on earlier lines, and append its scores for later lines to the predictions table.

    The scoring id is the run's start time at microsecond precision, encoded as an integer. The predictions and
    the model are committed in one transaction.
    """
    store = TableStore(spark, store_dir)
    run = Run.start(LINE_VALUE_EXPERIMENT, method)
    labelled = prepare_lines_for_scoring(read_invoice_lines(spark, data_dir)).dropna(
        subset="actual_sales_dollars"
    )
    lines = split_by_time(labelled.filter(period.contains("ordered_on")), "ordered_on")
    model = line_value.fit(method, only(lines, TRAIN))
    run = run.with_convergence(regressors.has_converged(model))
    scored = with_line_errors(line_value.predict(only(lines, VALIDATION), model))

    batch_columns = {
        "scoring_id": F.lit(int(f"{run.started_at:%y%m%d%H%M%S%f}")),
        "prediction_time": F.lit(run.started_at.isoformat()).cast("timestamp_ntz"),
    }
    with store.transaction() as changes:
        predictions = changes.append(
            PREDICTIONS, scored.withColumns(batch_columns)
        ).rows
        validation_rows = predictions.withColumn("split", F.lit(VALIDATION))
        metrics = compute_split_metrics(
            validation_rows, "actual_sales_dollars", "predicted_sales_dollars"
        )
        ModelRegistry(store).record(changes, run.with_metrics(metrics), model)
    return predictions.select(
        F.col("line_id").alias("id"),
        "invoice_id",
        "ordered_on",
        "actual_sales_dollars",
        "predicted_sales_dollars",
        "absolute_error",
        "percentage_error",
    )
