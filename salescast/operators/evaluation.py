"""Evaluate forecasts against actual sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.metrics import (
    MEAN_METRICS,
    METRICS,
    OVERFIT_GAP,
    error_metrics,
    loss_sign,
)
from salescast.functions.numeric import finite
from salescast.operators.conform import nullify_non_finite
from salescast.operators.series import aggregate_daily_dollars
from salescast.operators.splits import TRAIN, VALIDATION, only
from salescast.runtime import materialize

# Columns that describe each scored invoice line in the predictions table.
LINE_DESCRIPTION = (
    "invoice_id",
    "ordered_on",
    "store_no",
    "store_name",
    "category_name",
    "vendor_name",
    "im_desc",
    "pack",
    "bottle_volume_ml",
)
# Maps each naive baseline to the feature it uses as its prediction.
NAIVE_BASELINES = {
    "last_value": "y",
    "mean_7": "y_rolling_mean_7",
    "mean_30": "y_rolling_mean_30",
}

_RUN_ORDER = ("started_at", "run_id")


def join_with_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each finite forecast ``yhat`` to actual dollars ``y`` by county and day, dropping days without sales."""
    actuals = materialize(aggregate_daily_dollars(sales, period=None))
    return (
        forecasts.filter(finite("yhat").isNotNull())
        .join(actuals, ["county", "ds"])
        .select(*forecasts.columns, "y", (F.col("y") - F.col("yhat")).alias("residual"))
    )


def split_metrics(
    predictions: DataFrame, actual_col: str, predicted_col: str, *keys: str
) -> DataFrame:
    """Compute ``pair_count`` and all metrics for the training and validation splits of each group."""
    eval_df = predictions.filter(F.col("split").isin(TRAIN, VALIDATION))
    return eval_df.groupBy(*keys, "split").agg(
        F.count("*").alias("pair_count"), *error_metrics(actual_col, predicted_col)
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot per-run ``split_metrics`` to ``run_id``, ``metric`` and ``metric_value``, with names like ``train_mae``."""
    unpivoted = metrics.unpivot(
        ["run_id", "split"], list(METRICS), "metric", "metric_value"
    )
    return unpivoted.select(
        "run_id", F.concat_ws("_", "split", "metric").alias("metric"), "metric_value"
    )


def overfitting(metrics: DataFrame) -> DataFrame:
    """Compute each run's train-validation R2 gap from ``split_metrics`` and flag gaps above ``OVERFIT_GAP``."""

    def get_metric(split: str, name: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(name)))

    gap = get_metric(TRAIN, "r2") - get_metric(VALIDATION, "r2")
    return metrics.groupBy("run_id").agg(
        *(
            F.coalesce(get_metric(split, "pair_count"), F.lit(0)).alias(
                f"{split}_pairs"
            )
            for split in (TRAIN, VALIDATION)
        ),
        *(
            get_metric(split, "r2").alias(f"{split}_r2")
            for split in (TRAIN, VALIDATION)
        ),
        gap.alias("overfitting_score"),
        (gap > OVERFIT_GAP).alias("is_overfit"),
    )


def compute_pooled_and_county_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each run's validation metrics per county and pooled. The pooled row has a null county."""
    return (
        only(predictions, VALIDATION)
        .groupingSets([["run_id", "county"], ["run_id"]], "run_id", "county")
        .agg(
            F.count("*").alias("pair_count"), *error_metrics("y", "yhat", MEAN_METRICS)
        )
    )


def compute_errors_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics and prediction interval coverage of backtest forecasts per ``days_ahead``.

    ``baseline_rmse`` is the error of predicting ``mean_so_far``.
    """
    y = F.col("y")
    return forecasts.groupBy("days_ahead").agg(
        F.count("*").alias("pair_count"),
        *error_metrics("y", "yhat", MEAN_METRICS),
        F.sqrt(F.avg((y - F.col("mean_so_far")) ** 2)).alias("baseline_rmse"),
        F.avg(y.between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int")).alias(
            "coverage"
        ),
    )


def select_best_and_latest_runs(
    candidates: DataFrame, metric: str, mode: str
) -> DataFrame:
    """Return each experiment's number of scored ``candidates`` and its ``best`` and ``latest`` runs as structs.

    Scores are rounded to four decimal places, and ties go to the later run.
    """
    scored = candidates.filter(F.isnotnull(metric))
    run = F.struct(*candidates.columns)
    return scored.groupBy("experiment").agg(
        F.count("*").alias("candidates"),
        F.max_by(run, F.struct(-_metric_as_loss(metric, mode), *_RUN_ORDER)).alias(
            "best"
        ),
        F.max_by(run, F.struct(*_RUN_ORDER)).alias("latest"),
    )


def build_version_history(
    candidates: DataFrame, metric: str, mode: str, slices: int = 256
) -> DataFrame:
    """Return the runs that beat all earlier runs in their experiment, with their ``version`` and ``improvement``.

    ``superseded_at`` is the start time of the next version, or null for the current one. Scores are rounded to
    four decimal places, and a tie does not create a new version.

    A run that beats all earlier runs also does so within its hash bucket. Prefiltering in ``slices`` buckets
    leaves so few runs that even the largest experiment can then be sorted in a single partition.
    """
    loss = _metric_as_loss(metric, mode)

    def filter_improving_runs(
        runs: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        prior_runs = (
            Window.partitionBy(*partition_cols)
            .orderBy(*_RUN_ORDER)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_best = F.coalesce(loss < F.min(loss).over(prior_runs), F.lit(True))
        return (
            runs.withColumn("takes_lead", is_new_best)
            .filter("takes_lead")
            .drop("takes_lead")
        )

    prefiltered = filter_improving_runs(
        candidates.filter(F.isnotnull(metric)),
        "experiment",
        F.pmod(F.hash("run_id"), F.lit(slices)),
    )
    experiment_window = Window.partitionBy("experiment").orderBy(*_RUN_ORDER)
    return filter_improving_runs(prefiltered, "experiment").withColumns(
        {
            "version": F.row_number().over(experiment_window),
            "improvement": F.abs(F.col(metric) - F.lag(metric).over(experiment_window)),
            "superseded_at": F.lead("started_at").over(experiment_window),
        }
    )


def compute_naive_metrics(df: DataFrame) -> DataFrame:
    """Compute error metrics for the ``NAIVE_BASELINES`` on each split of the labeled data."""
    predictions = df.select(
        "split",
        "target_y",
        *(F.col(feature).alias(name) for name, feature in NAIVE_BASELINES.items()),
    )
    return (
        predictions.unpivot(
            ["split", "target_y"], list(NAIVE_BASELINES), "baseline", "guess"
        )
        .groupBy("baseline", "split")
        .agg(
            F.count("*").alias("row_count"),
            *error_metrics("target_y", "guess", ["rmse", "mae", "mape"]),
        )
    )


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Rank features by absolute Pearson correlation with the label. Constant features come last."""

    def compute_correlation(feature: str) -> Column:
        return F.try_divide(
            F.covar_pop(feature, label), F.stddev_pop(feature) * F.stddev_pop(label)
        )

    def build_entry(feature: str) -> Column:
        sort_key = F.coalesce(-F.round(F.abs(feature), 6), F.lit(1.0))
        return F.struct(
            sort_key.alias("weakness"),
            F.lit(feature).alias("name"),
            F.col(feature).alias("value"),
        )

    ranking = F.sort_array(F.array(*map(build_entry, features)))
    return (
        df.agg(*(compute_correlation(feature).alias(feature) for feature in features))
        .select(F.posexplode(ranking).alias("place", "entry"))
        .selectExpr(
            "entry.name AS feature",
            "entry.value AS correlation",
            "place + 1 AS feature_rank",
        )
    )


def prepare_lines_for_scoring(sales: DataFrame) -> DataFrame:
    """Select the invoice line columns used by the predictions table, replacing non-finite numbers with null."""
    actual = F.col("sales_dollars").alias("actual_sales_dollars")
    return nullify_non_finite(
        sales.select(F.col("id").alias("line_id"), *LINE_DESCRIPTION, actual)
    )


def with_line_errors(scored: DataFrame) -> DataFrame:
    """Add the absolute and the percentage error of ``predicted_sales_dollars``."""
    abs_error = F.abs(F.col("actual_sales_dollars") - F.col("predicted_sales_dollars"))
    return scored.withColumns(
        {
            "absolute_error": abs_error,
            "percentage_error": F.try_divide(
                100 * abs_error, F.abs("actual_sales_dollars")
            ),
        }
    )


def enrich_scores(scores: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each score to its invoice line and add error columns. Unmatched scores are dropped."""
    return with_line_errors(scores.join(prepare_lines_for_scoring(sales), "line_id"))


def _metric_as_loss(metric: str, mode: str) -> Column:
    """Convert a metric to a loss for comparing runs: lower is better, rounded to four decimal places."""
    return F.round(loss_sign(mode) * F.col(metric), 4)
