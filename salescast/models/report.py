"""Compute training run metrics and format them as a report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from salescast.functions.metrics import METRICS, OVERFIT_GAP
from salescast.operators.evaluation import split_metrics
from salescast.operators.splits import TRAIN, VALIDATION


def compute_split_metrics(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute metrics such as ``validation_rmse`` per non-empty split, plus the R2 gap as ``overfitting_score``."""
    split_rows = split_metrics(predictions_df, label_col, prediction_col).collect()
    metrics = {
        f"{row.split}_{metric}": row[metric] for row in split_rows for metric in METRICS
    }
    r2_scores = [metrics.get(f"{split}_r2") for split in (TRAIN, VALIDATION)]
    return metrics | {
        "overfitting_score": None if None in r2_scores else r2_scores[0] - r2_scores[1]
    }


def format_training_report(
    run_id: str, model_type: str, metrics: Mapping[str, float | None]
) -> str:
    """Format the metrics as a plain-text table with an overfitting assessment."""

    def format_metric(name: str) -> str:
        return "-" if metrics.get(name) is None else f"{metrics[name]:,.3f}"

    lines = [f"Run {run_id}, {model_type} model", f"{'':<6}{TRAIN:>16}{VALIDATION:>16}"]
    for metric in METRICS:
        lines.append(
            f"{metric.upper():<6}{format_metric(f'{TRAIN}_{metric}'):>16}{format_metric(f'{VALIDATION}_{metric}'):>16}"
        )
    r2_gap = metrics.get("overfitting_score")
    if r2_gap is not None:
        assessment = (
            "the model is overfitting"
            if r2_gap > OVERFIT_GAP
            else "no sign of overfitting"
        )
        lines.append(f"R2 gap {r2_gap:.3f}: {assessment}")
    return "\n".join(lines)
