"""Streaming inference that scores each incoming feature payload exactly once."""

from pyspark.sql import DataFrame, SparkSession

from salescast.models.registry import LATEST
from salescast.operators.series import aggregate_daily_dollars
from salescast.plans.serving import (
    PAYLOAD_FORECASTS,
    parse_and_score_payloads,
    get_or_train_forecaster,
)
from salescast.schemas import PAYLOAD_FIELDS
from salescast.sources.inputs import read_warehouse_lines, stream_input
from salescast.sources.store import TableStore, Transaction
from salescast.streaming.sink import run_into_store, batch_range_filter


def stream_payload_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
    model: str = LATEST,
) -> DataFrame:
    """Score the payloads that have arrived since the last run and return all forecasts.

    ``model`` selects the ``latest`` or ``best`` model as of the start of the run. A payload whose id is already in
    the forecast table is skipped as a duplicate, no matter how late it arrives.
    """
    store = TableStore(spark, store_dir)
    store.create(PAYLOAD_FORECASTS)
    forecaster = get_or_train_forecaster(
        store, aggregate_daily_dollars(read_warehouse_lines(spark, data_dir)), model
    )

    def score_batch(changes: Transaction, payloads: DataFrame) -> None:
        already_scored = changes.read(PAYLOAD_FORECASTS).filter(
            batch_range_filter(payloads, "payload_id")
        )
        changes.append(
            PAYLOAD_FORECASTS,
            parse_and_score_payloads(
                payloads.join(already_scored, "payload_id", "left_anti"), forecaster
            ),
        )

    payloads = stream_input(spark, data_dir, "scoring_payloads", PAYLOAD_FIELDS)
    run_into_store(
        payloads,
        store,
        PAYLOAD_FORECASTS.name,
        score_batch,
        interval,
        growing=[PAYLOAD_FORECASTS],
    )
    return store.read(PAYLOAD_FORECASTS)
