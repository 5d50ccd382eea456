"""Streaming ingestion of sales CSV files. Each must be moved into the landing folder atomically, under a new name."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.csv_checks import check_files
from salescast.plans.loads import SALES_CSV
from salescast.plans.marts import update_marts_incrementally, has_marts
from salescast.runtime import map_concurrently, materialize
from salescast.schemas import SALES_FIELDS
from salescast.sources.csv_files import read_records, stream_arrivals
from salescast.sources.store import Table, TableStore, Transaction
from salescast.streaming.sink import run_into_store
from salescast.tables import POPULATION, SALES

FILE_LEDGER = Table(
    "file_ledger",
    "file_name string, outcome string, record_count bigint, bad_records bigint, loaded_rows bigint, "
    "loaded_dollars double",
)
QUARANTINED_FILES = Table(
    "quarantined_files",
    "file_name string, record_no bigint, record_text string, reason string",
)


def ingest_records(changes: Transaction, records: DataFrame) -> None:
    """Append valid files, deduplicated per file, quarantine invalid ones and record every file in the ledger.

    If the store has marts, they are updated incrementally with the new lines.
    """
    validation = check_files(records, SALES_FIELDS)
    rows = materialize(validation.rows.distinct())
    load_stats = rows.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.sum("sales_dollars").alias("loaded_dollars"),
    )
    rows_by_table = {
        SALES: rows,
        QUARANTINED_FILES: records.join(
            validation.verdicts.dropna(subset="reason"), "file_name"
        ),
        FILE_LEDGER: validation.verdicts.join(load_stats, "file_name", "left").fillna(
            0, ["loaded_rows", "loaded_dollars"]
        ),
    }
    map_concurrently(
        changes.spark,
        lambda table: changes.append(table, rows_by_table[table]),
        rows_by_table,
    )
    if has_marts(changes):
        update_marts_incrementally(changes, rows, changes.read(POPULATION))


def ingest_folder(
    store: TableStore,
    folder: str,
    interval: str | None = None,
    max_batch_files: int = 10_000,
) -> None:
    """Ingest the files in ``folder`` that are not yet recorded in the ledger."""

    def ingest_batch(changes: Transaction, incoming_files: DataFrame) -> None:
        new_files = incoming_files.join(
            changes.read(FILE_LEDGER), "file_name", "left_anti"
        )
        # Safe to collect: a batch has at most ``max_batch_files`` names.
        entries = sorted({row.entry for row in new_files.collect()})
        if entries:
            ingest_records(changes, read_records(store.spark, folder, entries))

    tables = (SALES, QUARANTINED_FILES, FILE_LEDGER)
    store.create(*tables)
    # Each folder gets its own stream, with a separate checkpoint of processed files.
    stream_name = f"csv_ingest_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    run_into_store(
        stream_arrivals(store.spark, folder, max_batch_files),
        store,
        stream_name,
        ingest_batch,
        interval,
        growing=tables,
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restore the archived sales files to a new landing folder, ingest them as a stream and return the ledger."""
    store = TableStore(spark, store_dir)
    ingest_folder(store, SALES_CSV.restore(spark, data_dir))
    return store.read(FILE_LEDGER)
