"""Load the sales and population tables from CSV files.

An invalid file is rejected in full and reported, while the other files still load. Each load writes a validation
result per file to the table ``<table>_files``. The input path is a CSV file or a directory of CSV files.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import is_in_dates
from salescast.operators.csv_checks import (
    FileValidationResult,
    find_rule_violations,
    check_files,
    validate_headers,
)
from salescast.operators.merging import null_safe_join, find_new_rows
from salescast.operators.ordering import with_row_numbers
from salescast.plans.marts import update_marts_incrementally, has_marts
from salescast.runtime import map_concurrently, materialize, utc_now
from salescast.schemas import POPULATION_FIELDS, SALES_COLUMNS, SALES_FIELDS, Field
from salescast.sources.csv_files import read_records, restore_files
from salescast.sources.inputs import input_path, read_input
from salescast.sources.store import Table, TableStore, Transaction
from salescast.tables import POPULATION, SALES, SALES_ARCHIVE, all_sales

log = logging.getLogger(__name__)

QUARANTINED_RECORDS = Table("quarantined_records")
_MAX_LOGGED_REJECTIONS = 50


@dataclass(frozen=True)
class CsvSource:
    """A CSV feed: its target table, its fields and the input table that archives its raw records."""

    table: Table
    fields: Sequence[Field]
    archive: str

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def verdicts(self) -> Table:
        return Table(f"{self.table.name}_files")

    def restore(self, spark: SparkSession, data_dir: str) -> str:
        """Restore the CSV files archived in ``data_dir`` to a new landing directory, and return its path."""
        return restore_files(read_input(spark, data_dir, self.archive))


SALES_CSV = CsvSource(SALES, SALES_FIELDS, "invoice_csv")
POPULATION_CSV = CsvSource(POPULATION, POPULATION_FIELDS, "population_csv")
CSV_SOURCES = (SALES_CSV, POPULATION_CSV)


class RecordCountMismatchError(RuntimeError):
    """A load's row counts do not reconcile with its accepted files, so it must not be committed."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``rows`` holds the written data columns, and ``rejections`` lists the first rejected files."""

    accepted_files: int
    rejected_files: int
    rows_written: int
    repeats_removed: int
    rows: DataFrame
    rejections: Sequence[str]


Loader = Callable[[Transaction, CsvSource, str], LoadReport]


def bulk_load(changes: Transaction, source: CsvSource, path: str) -> LoadReport:
    """Run a table's initial load. Fields are mapped by position, and duplicates are kept."""
    validation = check_files(
        read_records(changes.spark, path, unread_header=True),
        source.fields,
        by_position=True,
    )
    written = changes.replace(source.table, validation.rows.select(source.columns))
    return _report(changes, source, validation, written.rows, written.count, repeats=0)


def reload(changes: Transaction, source: CsvSource, path: str) -> LoadReport:
    """Overwrite a table. Fields are mapped by name, and records are deduplicated.

    Records that differ only in an extra column are not duplicates, but sales already in the archive are. If no file
    is accepted, the table is left unchanged.
    """
    validation = check_files(read_records(changes.spark, path), source.fields)
    deduped = validation.rows.groupBy(*source.columns, "extra_fields").agg(
        F.count("*").alias("records")
    )
    if validation.verdicts.filter(F.col("outcome") == "loaded").isEmpty():
        return _report(changes, source, validation, deduped, 0, repeats=0)

    archived_count = 0
    if source.table == SALES and changes.exists(SALES_ARCHIVE):
        incoming = materialize(deduped)
        archive = changes.read(SALES_ARCHIVE)
        already_archived, deduped = (
            null_safe_join(incoming, archive, SALES_COLUMNS, how)
            for how in ("semi", "anti")
        )
        archived_count = already_archived.agg(F.sum("records")).first()[0] or 0
    written = changes.replace(source.table, deduped, tally="records")
    return _report(
        changes,
        source,
        validation,
        written.rows,
        written.count,
        written.tally - written.count + archived_count,
    )


def append_new_sales(changes: Transaction, path: str) -> LoadReport:
    """Append incoming lines that are not already live or archived to the sales table, and update any marts.

    Ids are assigned in county code order, so a later merge, which keeps an invoice's last code, is deterministic.
    """
    validation = check_files(read_records(changes.spark, path), SALES_FIELDS)
    incoming = materialize(validation.rows.select(SALES_COLUMNS))
    new_lines = find_new_lines(changes, incoming)
    numbered = with_row_numbers(
        new_lines,
        ["county_fips_code", "invoice_id"],
        "id",
        start=changes.next_id(SALES),
    )
    written = changes.append(
        SALES,
        numbered.withColumn("created_at", F.to_timestamp_ntz(F.lit(str(utc_now())))),
    )
    if has_marts(changes):
        update_marts_incrementally(changes, written.rows, changes.read(POPULATION))
    return _report(
        changes,
        SALES_CSV,
        validation,
        written.rows,
        written.count,
        incoming.count() - written.count,
    )


def find_new_lines(changes: Transaction, lines: DataFrame) -> DataFrame:
    """Return the distinct lines that are neither live nor archived. Only stored lines with matching dates are read."""
    changes.create(SALES)
    # Safe to collect: one row per calendar day.
    daily_counts = lines.groupBy("ordered_on", F.expr(SALES.period)).count().collect()
    date_filter = is_in_dates("ordered_on", [day for day, _, _ in daily_counts])
    existing = all_sales(changes, {month for _, month, _ in daily_counts}).filter(
        date_filter
    )
    return find_new_rows(
        lines, existing, SALES_COLUMNS, sum(count for _, _, count in daily_counts)
    )


def invoice_csv_bulk_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bulk-load the archived sales CSV files, and return the loaded lines."""
    return _load_archive(bulk_load, SALES_CSV, TableStore(spark, store_dir), data_dir)


def invoice_csv_reload(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reload the sales table from the archived CSV files, and return the loaded lines."""
    return _load_archive(reload, SALES_CSV, TableStore(spark, store_dir), data_dir)


def population_csv_bulk_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bulk-load the archived population CSV files, and return the loaded estimates."""
    return _load_archive(
        bulk_load, POPULATION_CSV, TableStore(spark, store_dir), data_dir
    )


def population_csv_reload(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reload the population table from the archived CSV files, and return the loaded estimates."""
    return _load_archive(reload, POPULATION_CSV, TableStore(spark, store_dir), data_dir)


def invoice_append_new(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append new lines from the archived CSV files to the sales table, and return the appended lines."""
    with TableStore(spark, store_dir).transaction() as changes:
        changes.attach(SALES, input_path(data_dir, "invoice_lines"))
        return append_new_sales(changes, SALES_CSV.restore(spark, data_dir)).rows


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived CSV file's missing and extra columns, and whether its header is valid."""

    def validate_source(source: CsvSource) -> DataFrame:
        return validate_headers(
            read_input(spark, data_dir, source.archive), source.fields
        ).select(
            F.lit(source.table.name).alias("source"),
            "file_name",
            "column_count",
            "record_count",
            F.array_join("missing_columns", ",").alias("missing_columns"),
            F.array_join("extra_columns", ",").alias("extra_columns"),
            "is_valid",
            "in_order",
        )

    return validate_source(SALES_CSV).unionByName(validate_source(POPULATION_CSV))


def csv_record_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all rule violations in the archived records, and quarantine the invalid records unchanged for repair."""

    def validate_source(source: CsvSource) -> DataFrame:
        violations = find_rule_violations(
            read_input(spark, data_dir, source.archive), source.fields
        )
        return violations.select(F.lit(source.table.name).alias("source"), "*")

    sales, population = map_concurrently(spark, validate_source, CSV_SOURCES)
    quarantined = TableStore(spark, store_dir).replace(
        QUARANTINED_RECORDS, sales.unionByName(population)
    )
    return quarantined.drop("record_text")


def _load_archive(
    loader: Loader, source: CsvSource, store: TableStore, data_dir: str
) -> DataFrame:
    with store.transaction() as changes:
        return loader(changes, source, source.restore(store.spark, data_dir)).rows


def _report(
    changes: Transaction,
    source: CsvSource,
    validation: FileValidationResult,
    rows: DataFrame,
    count: int,
    repeats: int,
) -> LoadReport:
    """Write and summarize the per-file results. Raise unless every accepted record was written or is a duplicate."""
    is_loaded = F.col("outcome") == "loaded"
    observation = Observation()
    observed = validation.verdicts.observe(
        observation,
        F.count_if(is_loaded).alias("accepted"),
        F.count_if(~is_loaded).alias("rejected"),
        F.sum(F.when(is_loaded, F.col("record_count"))).alias("records"),
    )
    file_results = changes.replace(source.verdicts, observed).rows
    accepted, rejected, records = (
        observation.get[name] for name in ("accepted", "rejected", "records")
    )
    if count + repeats != (records or 0):
        raise RecordCountMismatchError(
            f"{source.table.name}: of {records} records, {count} are stored and {repeats} repeated"
        )
    failures = (
        file_results.filter(~is_loaded)
        .orderBy("file_name")
        .take(_MAX_LOGGED_REJECTIONS)
        if rejected
        else []
    )
    rejections = [f"{failure.file_name} ({failure.reason})" for failure in failures]
    report = LoadReport(
        accepted, rejected, count, repeats, rows.select(source.columns), rejections
    )
    log.info(
        "%s: stored %d rows from %d files and left out %d repeats",
        source.table.name,
        report.rows_written,
        report.accepted_files,
        report.repeats_removed,
    )
    if rejected:
        log.warning(
            "%s: rejected %d files, all listed in %s",
            source.table.name,
            rejected,
            source.verdicts.name,
        )
        for rejection in rejections:
            log.warning("Rejected %s", rejection)
    return report
