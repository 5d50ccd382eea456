"""Streaming refresh of the three marts from incoming sales lines.

Late data is always accepted, and duplicates can arrive at any time. Stateful deduplication would have to keep
every line in state, so each batch is deduplicated against the stored table instead, for its own dates only.
The marts are then updated incrementally from the new lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salescast.plans.loads import find_new_lines
from salescast.plans.marts import update_marts_incrementally, read_combined_marts
from salescast.schemas import SALES_FIELDS
from salescast.sources.inputs import read_population, stream_input
from salescast.sources.store import TableStore, Transaction
from salescast.streaming.sink import run_into_store
from salescast.tables import MARTS, SALES


def absorb_lines(changes: Transaction, lines: DataFrame, population: DataFrame) -> None:
    """Append the lines that are not already stored and update the affected partitions of each mart."""
    update_marts_incrementally(
        changes, changes.append(SALES, find_new_lines(changes, lines)).rows, population
    )


def stream_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Process the invoice lines that have arrived since the last run and return the three marts."""
    store = TableStore(spark, store_dir)
    store.create(SALES, *MARTS)
    population = read_population(spark, data_dir)
    lines = stream_input(spark, data_dir, "invoice_lines", SALES_FIELDS)
    run_into_store(
        lines,
        store,
        "marts",
        partial(absorb_lines, population=population),
        interval,
        growing=[SALES],
    )
    return read_combined_marts(store.snapshot())
