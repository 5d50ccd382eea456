"""Initialize the warehouse and keep it in sync with its CSV sources, each of which is a file or a directory.

Each job commits all its tables atomically. Readers never see new base tables with stale marts, and a failed
job leaves the warehouse unchanged.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.polls import find_changes, get_last_seen_polls
from salescast.plans.loads import (
    CSV_SOURCES,
    POPULATION_CSV,
    SALES_CSV,
    CsvSource,
    Loader,
    LoadReport,
    bulk_load,
    reload,
)
from salescast.plans.marts import build_marts, read_combined_marts
from salescast.runtime import create_literal_df, map_concurrently, materialize
from salescast.sources.csv_files import list_files
from salescast.sources.inputs import input_path, read_input
from salescast.sources.store import Snapshot, Table, TableStore, Transaction
from salescast.tables import MARTS, POPULATION, PREDICTIONS, SALES

log = logging.getLogger(__name__)

LOADED_FILES = Table(
    "loaded_files", "path string, modified_at timestamp, size_bytes bigint"
)
POLLED_FILES = Table(
    "polled_files",
    "file_name string, polled_at timestamp_ntz, modified_at timestamp_ntz, size_bytes bigint",
)


class UnusableSourceError(RuntimeError):
    """Raised when none of a source's files could be loaded."""


@dataclass(frozen=True)
class WarehouseReport:
    """Result of a warehouse job: the action taken, a report per loaded table and a row count per rebuilt mart."""

    action: str
    loads: Mapping[str, LoadReport] = field(default_factory=dict)
    mart_rows: Mapping[str, int] = field(default_factory=dict)


def set_up(
    store: TableStore, sales_path: str, population_path: str, allow_empty: bool = False
) -> WarehouseReport:
    """Create all tables, bulk-load both sources and build the marts. No-op if the warehouse is already loaded.

    Fails if a source has no accepted files, unless ``allow_empty`` is set, in which case its table starts empty.
    """
    if store.snapshot().exists(LOADED_FILES):
        return WarehouseReport("unchanged")
    paths = {SALES_CSV: sales_path, POPULATION_CSV: population_path}
    with store.transaction() as txn:
        create_tables(txn)
        load_reports = _load_sources(
            txn, bulk_load, paths, _list_source_files(store.spark, paths)
        )
        if not allow_empty:
            _require_accepted_files(load_reports)
        return WarehouseReport("loaded", load_reports, build_marts(txn))


def refresh(
    store: TableStore, sales_path: str, population_path: str
) -> WarehouseReport:
    """Run the scheduled refresh: build any missing marts, otherwise do a full reload if a source file has changed.

    Changes are detected by comparing the current file listing with the one saved at the last load, so none
    are missed no matter how infrequently the job runs.
    """
    snapshot = store.snapshot()
    if not all(map(snapshot.exists, MARTS)):
        return build_missing_marts(store)

    paths = {SALES_CSV: sales_path, POPULATION_CSV: population_path}
    source_files = _list_source_files(store.spark, paths)
    if not _sources_changed(snapshot, source_files):
        log.info("No source file has changed")
        return WarehouseReport("unchanged")

    with store.transaction() as txn:
        load_reports = _load_sources(txn, reload, paths, source_files)
        _require_accepted_files(load_reports)
        return WarehouseReport("reloaded", load_reports, build_marts(txn))


def create_tables(txn: Transaction) -> None:
    """Create any warehouse tables that do not exist yet."""
    for table in (SALES, POPULATION, *MARTS, PREDICTIONS):
        txn.create(table)


def drop_derived_tables(store: TableStore) -> None:
    """Drop the marts and the predictions table, keeping the base tables."""
    with store.transaction() as txn:
        for table in (*MARTS, PREDICTIONS):
            txn.drop(table)


def build_missing_marts(store: TableStore) -> WarehouseReport:
    """Build any missing marts from the stored base tables."""
    with store.transaction() as txn:
        missing_marts = [mart for mart in MARTS if not txn.exists(mart)]
        create_tables(txn)
        return WarehouseReport("built_marts", mart_rows=build_marts(txn, missing_marts))


def warehouse_first_boot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse from the archived deliveries and return its three marts."""
    store = TableStore(spark, store_dir)
    set_up(store, *_restore_sources(spark, data_dir), allow_empty=True)
    return read_combined_marts(store.snapshot())


def warehouse_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restore the archived files, refresh the warehouse from them and return its three marts."""
    store = TableStore(spark, store_dir)
    with store.transaction() as txn:
        create_tables(txn)
    refresh(store, *_restore_sources(spark, data_dir))
    return read_combined_marts(store.snapshot())


def marts_reset_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Drop the derived tables, rebuild the marts from the base tables and return summary statistics per mart."""
    store = TableStore(spark, store_dir)
    with store.transaction() as txn:
        txn.attach(SALES, input_path(data_dir, "invoice_lines"))
        txn.attach(POPULATION, input_path(data_dir, "population_estimates"))
    drop_derived_tables(store)
    row_counts = create_literal_df(
        spark,
        build_missing_marts(store).mart_rows.items(),
        "mart string, row_count bigint",
    )

    mart_stats = (
        read_combined_marts(store.snapshot())
        .groupBy("mart")
        .agg(
            F.count_if(F.isnull("amount")).alias("null_amounts"),
            F.sum("amount").alias("amount_sum"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return row_counts.join(mart_stats, "mart", "left").fillna({"null_amounts": 0})


def changed_sources(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the polls that found a new or modified file, and whether a file age check alone would have detected it.

    Runs incrementally: the last seen state of each file is persisted, and the next run reports only later changes.
    """
    with TableStore(spark, store_dir).transaction() as txn:
        txn.create(POLLED_FILES)
        last_seen_polls = txn.read(POLLED_FILES)

        def filter_after_watermark(polls: DataFrame) -> DataFrame:
            watermarks = last_seen_polls.select(
                "file_name", F.col("polled_at").alias("reached")
            )
            is_new = F.isnull("reached") | (F.col("polled_at") > F.col("reached"))
            return (
                polls.join(watermarks, "file_name", "left")
                .filter(is_new)
                .drop("reached")
            )

        polls = last_seen_polls.unionByName(
            filter_after_watermark(read_input(spark, data_dir, "source_polls"))
        )
        txn.replace(POLLED_FILES, get_last_seen_polls(polls))
        return filter_after_watermark(find_changes(polls))


def _restore_sources(spark: SparkSession, data_dir: str) -> list[str]:
    return map_concurrently(
        spark, lambda source: source.restore(spark, data_dir), CSV_SOURCES
    )


def _list_source_files(
    spark: SparkSession, paths: Mapping[CsvSource, str]
) -> DataFrame:
    """Snapshot the source file listing. Called before a load so that the next run detects changes made during it."""
    sales_files, population_files = (list_files(spark, path) for path in paths.values())
    return materialize(sales_files.unionByName(population_files))


def _sources_changed(snapshot: Snapshot, source_files: DataFrame) -> bool:
    if not snapshot.exists(LOADED_FILES):
        return True
    loaded_files = snapshot.read(LOADED_FILES).withColumn("is_loaded", F.lit(True))
    all_files = source_files.withColumn("is_loaded", F.lit(False)).unionByName(
        loaded_files
    )
    is_unmatched = (F.min("is_loaded") == F.max("is_loaded")).alias("on_one_side")
    return (
        not all_files.groupBy(source_files.columns)
        .agg(is_unmatched)
        .filter("on_one_side")
        .isEmpty()
    )


def _load_sources(
    txn: Transaction,
    loader: Loader,
    paths: Mapping[CsvSource, str],
    source_files: DataFrame,
) -> dict[str, LoadReport]:
    txn.replace(LOADED_FILES, source_files)
    reports = map_concurrently(
        txn.spark, lambda source: loader(txn, source, paths[source]), paths
    )
    return {
        source.table.name: report for source, report in zip(paths, reports, strict=True)
    }


def _require_accepted_files(load_reports: Mapping[str, LoadReport]) -> None:
    errors = [
        f"No {name} file was accepted. Rejected: {'; '.join(report.rejections) or 'none'}."
        for name, report in load_reports.items()
        if not report.accepted_files
    ]
    if errors:
        raise UnusableSourceError(" ".join(errors))
