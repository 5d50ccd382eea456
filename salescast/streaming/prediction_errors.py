"""Running error metrics for each scoring batch, updated as its line scores arrive.

Each metric is stored with the sum and count of its error terms, so micro-batches can update it incrementally.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.metrics import MEAN_METRICS, error_terms, finalize_mean_metric
from salescast.operators.evaluation import prepare_lines_for_scoring
from salescast.plans.evaluation import find_new_scores
from salescast.schemas import LINE_SCORE_FIELDS, to_ddl
from salescast.sources.inputs import read_invoice_lines, stream_input
from salescast.sources.store import Table, TableStore, Transaction
from salescast.streaming.sink import run_into_store, batch_range_filter
from salescast.tables import SCORE_MONTH

SEEN_SCORES = Table(
    "seen_scores",
    to_ddl(LINE_SCORE_FIELDS),
    period=SCORE_MONTH,
    sorted_by=("scoring_id",),
)
SCORING_METRICS = Table(
    "scoring_metrics",
    "scoring_id bigint, score_count bigint, pair_count bigint, "
    + ", ".join(
        f"{name} double, {name}_sum double, {name}_terms bigint"
        for name in MEAN_METRICS
    ),
)
_RUNNING_TOTALS = (
    "score_count",
    *(f"{name}_{suffix}" for name in MEAN_METRICS for suffix in ("sum", "terms")),
)


def absorb_scores(changes: Transaction, scores: DataFrame, sales: DataFrame) -> None:
    """Append the scores that are not already stored and update the metrics of their scoring batches."""
    new_scores = changes.append(
        SEEN_SCORES, find_new_scores(changes, SEEN_SCORES, scores)
    ).rows

    # Count scores separately from matched pairs, so the join can be an inner join that broadcasts the small side.
    score_counts = new_scores.select("scoring_id", F.lit(1).alias("score_count"))
    terms = error_terms(F.col("actual_sales_dollars"), F.col("predicted_sales_dollars"))
    actuals = prepare_lines_for_scoring(sales).filter(
        batch_range_filter(new_scores, "line_id")
    )
    line_errors = new_scores.join(actuals, "line_id").select(
        "scoring_id",
        *(term.alias(f"{name}_sum") for name, term in terms.items()),
        *(
            term.isNotNull().cast("int").alias(f"{name}_terms")
            for name, term in terms.items()
        ),
    )
    totals = (
        changes.read(SCORING_METRICS)
        .unionByName(score_counts, allowMissingColumns=True)
        .unionByName(line_errors, allowMissingColumns=True)
        .groupBy("scoring_id")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _RUNNING_TOTALS)
        )
    )
    metrics = {
        name: finalize_mean_metric(name, F.try_divide(f"{name}_sum", f"{name}_terms"))
        for name in MEAN_METRICS
    }
    changes.replace(
        SCORING_METRICS,
        totals.withColumns({"pair_count": F.col("mae_terms"), **metrics}),
    )


def stream_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Process the line scores that have arrived since the last run and return the metrics per scoring batch."""
    store = TableStore(spark, store_dir)
    store.create(SEEN_SCORES, SCORING_METRICS)
    sales = read_invoice_lines(spark, data_dir)
    scores = stream_input(spark, data_dir, "line_scores", LINE_SCORE_FIELDS)
    apply_batch = partial(absorb_scores, sales=sales)
    run_into_store(
        scores,
        store,
        SCORING_METRICS.name,
        apply_batch,
        interval,
        growing=[SEEN_SCORES],
    )
    return store.read(SCORING_METRICS).select(
        "scoring_id", "score_count", "pair_count", *MEAN_METRICS
    )
