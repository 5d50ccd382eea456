"""Evaluation of logged forecasts and line scores against actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.metrics import error_metrics
from salescast.models.registry import record_runs
from salescast.operators import evaluation
from salescast.operators.merging import null_safe_join, find_new_rows
from salescast.operators.splits import VALIDATION, only
from salescast.runtime import materialize
from salescast.schemas import LINE_SCORE_COLUMNS
from salescast.sources.inputs import (
    read_input,
    read_invoice_lines,
    read_warehouse_lines,
)
from salescast.sources.store import Snapshot, Table, TableStore
from salescast.tables import PREDICTIONS

BEST_RUNS = Table("best_runs")
MODEL_VERSIONS = Table("model_versions")


def forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged forecasts with actual sales."""
    forecasts = read_input(spark, data_dir, "forecast_log").select(
        "run_id", "county", "ds", "split", "yhat"
    )
    return evaluation.join_with_actuals(
        forecasts, read_warehouse_lines(spark, data_dir)
    )


def run_metrics_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return training and validation metrics for each known run, and record any runs not yet in the registry."""
    runs = read_input(spark, data_dir, "model_runs")
    metrics_by_split = materialize(_compute_metrics_by_run(spark, data_dir))
    metrics = evaluation.unpivot_metrics(metrics_by_split)

    overfitting_scores = evaluation.overfitting(metrics_by_split).select(
        "run_id", F.lit("overfitting_score"), "overfitting_score"
    )
    metrics_map = F.map_from_entries(F.collect_list(F.struct("metric", "metric_value")))
    metrics_by_run = (
        metrics.union(overfitting_scores)
        .groupBy("run_id")
        .agg(metrics_map.alias("metrics"))
    )
    records = runs.join(metrics_by_run, "run_id").withColumn(
        "run_id", F.col("run_id").cast("string")
    )
    with TableStore(spark, store_dir).transaction() as txn:
        record_runs(txn, records.withColumn("model_folder", F.lit(None)))
    return runs.join(metrics, "run_id").select(
        "run_id", "experiment", "model_type", "metric", "metric_value"
    )


def overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's training and validation R-squared, flagging large gaps as overfitting."""
    return evaluation.overfitting(_compute_metrics_by_run(spark, data_dir))


def pooled_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's validation error metrics, both pooled across counties and per county."""
    return evaluation.compute_pooled_and_county_metrics(
        forecast_actual_pairs(spark, data_dir)
    )


def best_run_selection(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    metric: str = "rmse",
    mode: str = "min",
) -> DataFrame:
    """Return the best and latest completed runs of each experiment, and write them to ``best_runs``.

    The best run has the lowest (``mode="min"``) or highest (``mode="max"``) ``metric`` on the validation split.
    """
    best_runs = evaluation.select_best_and_latest_runs(
        _get_validated_runs(spark, data_dir, metric), metric, mode
    ).select(
        "experiment",
        "candidates",
        *(
            F.col(f"best.{name}").alias(f"best_{name}")
            for name in ("run_id", "model_type", "settings", metric)
        ),
        *(
            F.col(f"latest.{name}").alias(f"latest_{name}")
            for name in ("run_id", metric)
        ),
    )
    return (
        TableStore(spark, store_dir).replace(BEST_RUNS, best_runs).drop("best_settings")
    )


def model_version_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    metric: str = "rmse",
    mode: str = "min",
) -> DataFrame:
    """Register a version in ``model_versions`` for each completed run that beat its experiment's previous best.

    The ``stage`` is ``staging`` for an experiment's latest version and ``archived`` for earlier ones.
    """
    versions = evaluation.build_version_history(
        _get_validated_runs(spark, data_dir, metric), metric, mode
    ).select(
        "experiment",
        "version",
        F.when(F.isnull("superseded_at"), "staging")
        .otherwise("archived")
        .alias("stage"),
        "run_id",
        "model_type",
        "started_at",
        "superseded_at",
        F.col(metric).alias(f"validation_{metric}"),
        "improvement",
    )
    return TableStore(spark, store_dir).replace(MODEL_VERSIONS, versions)


def prediction_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append new line scores, with line details and errors, to the predictions table.

    Return the stored row for each distinct input score, including those written by earlier runs.
    """
    scores = read_input(spark, data_dir, "line_scores")
    sales = read_invoice_lines(spark, data_dir)
    with TableStore(spark, store_dir).transaction() as txn:
        txn.create(PREDICTIONS)
        existing_predictions = null_safe_join(
            txn.read(PREDICTIONS), scores.distinct(), LINE_SCORE_COLUMNS, "semi"
        )
        new_predictions = evaluation.enrich_scores(
            find_new_scores(txn, PREDICTIONS, scores), sales
        )
        return (
            txn.append(PREDICTIONS, new_predictions)
            .rows.unionByName(existing_predictions)
            .drop("id")
        )


def find_new_scores(snapshot: Snapshot, table: Table, scores: DataFrame) -> DataFrame:
    """Return distinct line scores not yet in ``table``, reading only the partitions for their prediction months."""
    counts_by_month = dict(scores.groupBy(F.expr(table.period)).count().collect())
    return find_new_rows(
        scores,
        snapshot.read(table, counts_by_month),
        LINE_SCORE_COLUMNS,
        sum(counts_by_month.values()),
    )


def _get_validated_runs(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    """Return completed runs that have validation forecasts, with ``metric`` computed on that split."""
    validation = only(forecast_actual_pairs(spark, data_dir), VALIDATION)
    run_metrics = validation.groupBy("run_id").agg(
        *error_metrics("y", "yhat", [metric])
    )
    completed_runs = read_input(spark, data_dir, "model_runs").filter(
        F.col("training_status") == "completed"
    )
    return completed_runs.join(run_metrics, "run_id")


def _compute_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.split_metrics(
        forecast_actual_pairs(spark, data_dir), "y", "yhat", "run_id"
    )
