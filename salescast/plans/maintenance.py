"""Maintenance jobs for the sales table: upserts, archiving and incremental mart updates."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import year_and_month
from salescast.functions.numeric import finite_sum
from salescast.operators import marts, merging
from salescast.operators.conform import nullify_non_finite, with_validation_errors
from salescast.plans.loads import SALES_CSV, append_new_sales
from salescast.plans.marts import (
    build_marts,
    has_marts,
    rebuild_mart_months,
    read_combined_marts,
)
from salescast.runtime import materialize, materialize_buckets, materialize_groups
from salescast.schemas import SALES_COLUMNS, SALES_FIELDS
from salescast.sources.csv_files import list_files
from salescast.sources.filesystem import escape_glob
from salescast.sources.inputs import input_path, read_warehouse_lines
from salescast.sources.store import Snapshot, Table, TableStore, Transaction
from salescast.tables import POPULATION, SALES, SALES_ARCHIVE, STORE_SALES, all_sales

log = logging.getLogger(__name__)

REJECTED_LINES = Table("refused_lines")
APPLIED_FILES = Table(
    "applied_files", "path string, modified_at timestamp, size_bytes bigint"
)
RETENTION_MONTHS = 24
_NEXT_STEP_KEY = "maintenance:next_step"
_BUCKETED_INVOICE_LINES = 100_000


@dataclass(frozen=True)
class MergeReport:
    """The merged table with each row's ``outcome``, and the number of rows per outcome."""

    rows: DataFrame
    counts: Mapping[str, int]


def upsert_lines(changes: Transaction, incoming: DataFrame) -> MergeReport:
    """Upsert lines into the sales table by invoice id. Lines that fail validation go to ``refused_lines``.

    Matching lines are replaced whether live or archived. Only the affected months are rewritten, along with the
    corresponding partitions of any marts. ``incoming`` is read and validated once, then bucketed by invoice id,
    so matching shuffles a few columns per invoice instead of full rows.
    """
    validated = with_validation_errors(
        nullify_non_finite(incoming.select(SALES_COLUMNS)), SALES_FIELDS
    )
    validated = materialize_buckets(validated, "invoice_id")
    valid, invalid = validated.filter(F.col("faults") == ""), validated.filter(
        F.col("faults") != ""
    )
    # Lines with a null invoice id share one bucket, so repartition the invalid lines to avoid skew.
    invalid = (
        invalid.repartition(*validated.columns)
        .groupBy(validated.columns)
        .agg(F.count("*").alias("copies"))
    )
    rejected = changes.replace(
        REJECTED_LINES, invalid.withColumn("lines", F.col("copies")), tally="lines"
    ).tally

    matches = merging.match_invoices(all_sales(changes), valid, F.expr(SALES.period))
    # Partition by match type so that each join below reads only the files it needs.
    invoices = materialize_groups(
        matches, "concat(outcome, if(incoming_lines > 1, '_several', ''))"
    )
    summary = merging.summarize_matches(invoices)
    months = summary.changed_periods
    if summary.longest_invoice > _BUCKETED_INVOICE_LINES:
        # Drop the bucketing: a bucket is read by a single task, whereas a shuffle lets Spark split a skewed invoice.
        valid = materialize(valid)

    def read_retained_lines(table: Table) -> DataFrame:
        return merging.kept_lines(
            nullify_non_finite(changes.read(table, months)),
            invoices,
            summary.mostly_kept,
        )

    def build_upserts(outcome: str) -> DataFrame:
        return merging.build_upsert_rows(
            valid, invoices.filter(F.col("outcome") == outcome)
        )

    retained_and_replaced = read_retained_lines(SALES).unionByName(
        build_upserts("replaced"), allowMissingColumns=True
    )
    if not summary.other_periods:
        # Clear the table to avoid scanning attached data for months to carry over.
        changes.clear(SALES)
    # Ids increase with each write, so a line's outcome can be derived from its id.
    first_replaced_id = changes.next_id(SALES)
    rewritten = changes.replace_periods(SALES, months, retained_and_replaced).count
    first_inserted_id = changes.next_id(SALES)
    inserted = changes.append(SALES, build_upserts("inserted")).count
    if changes.exists(SALES_ARCHIVE):
        rewritten += changes.replace_periods(
            SALES_ARCHIVE, months, read_retained_lines(SALES_ARCHIVE)
        ).count
    if has_marts(changes):
        rebuild_mart_months(changes, months)

    outcome = F.when(F.col("id") >= first_inserted_id, "inserted").when(
        F.col("id") >= first_replaced_id, "replaced"
    )
    merged = nullify_non_finite(all_sales(changes)).withColumn(
        "outcome", outcome.otherwise("kept")
    )
    untouched = (
        all_sales(changes, summary.other_periods).count()
        if summary.other_periods
        else 0
    )
    replaced = rewritten + untouched - summary.kept_lines
    counts = {
        "kept": summary.kept_lines,
        "replaced": replaced,
        "inserted": inserted,
        "refused": rejected,
    }
    log.info("Merged into %s: %s", SALES.name, counts)
    return MergeReport(merged, counts)


def archive_old_months(changes: Transaction, months: int) -> int:
    """Archive all but the latest ``months`` calendar months, and return the number of lines moved."""
    if months < 1:
        raise ValueError("The retention period must be at least one month")
    changes.create(SALES_ARCHIVE)
    live_months = changes.periods(SALES)
    expired = [
        month
        for month in live_months
        if _months_between(month, live_months[-1]) >= months
    ]
    if not expired:
        return 0
    return changes.move_periods(SALES, SALES_ARCHIVE, expired).count


def update_store_mart(changes: Transaction, new_lines: DataFrame) -> DataFrame:
    """Merge new lines into the store mart, and return the changed groups. Only the affected months are rewritten."""
    deltas = materialize(marts.aggregate_monthly_store_sales(new_lines))
    months = STORE_SALES.periods_of(deltas)
    existing = changes.read(STORE_SALES, months)
    if months:
        changes.replace_periods(
            STORE_SALES,
            months,
            marts.merge_sales_totals(existing, deltas, marts.STORE_SALES_KEY),
        )
    return marts.compute_store_month_changes(existing, deltas)


def warehouse_ingest_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the public warehouse table into the sales table, and return the merged table."""
    with TableStore(spark, store_dir).transaction(bulk=True) as changes:
        changes.attach(SALES, input_path(data_dir, "invoice_lines"))
        return upsert_lines(changes, read_warehouse_lines(spark, data_dir)).rows.select(
            *SALES_COLUMNS, "outcome"
        )


def retention_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Apply the retention period to the sales table, and report whether each month is now live or archived."""
    store = TableStore(spark, store_dir)
    with store.transaction() as changes:
        changes.attach(SALES, input_path(data_dir, "invoice_lines"))
        log.info("Archived %d lines", archive_old_months(changes, months))
    return _summarize_months(store.snapshot())


def warehouse_maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Apply retention, append the archived CSV files, upsert the public warehouse table and apply retention again.

    Returns the three marts, which aggregate both live and archived lines, plus monthly line counts under the mart
    names ``live`` and ``archive``. Each step commits its own transaction to the same table store.
    """
    store = TableStore(spark, store_dir)
    with store.transaction(bulk=True) as changes:
        changes.attach(SALES, input_path(data_dir, "invoice_lines"))
        changes.attach(POPULATION, input_path(data_dir, "population_estimates"))
        if not has_marts(changes):
            build_marts(changes)
    steps = (
        lambda changes: archive_old_months(changes, months),
        lambda changes: append_new_sales(changes, SALES_CSV.restore(spark, data_dir)),
        lambda changes: upsert_lines(changes, read_warehouse_lines(spark, data_dir)),
        lambda changes: archive_old_months(changes, months),
    )
    # Resume an interrupted cycle from its checkpoint. Rerunning the append would reinsert lines the upsert replaced.
    for step_index in range(store.snapshot().marks.get(_NEXT_STEP_KEY, 0), len(steps)):
        with store.transaction(bulk=True) as changes:
            steps[step_index](changes)
            changes.marks[_NEXT_STEP_KEY] = (step_index + 1) % len(steps)

    snapshot = store.snapshot()
    monthly_summary = _summarize_months(snapshot)
    row_counts = monthly_summary.selectExpr(
        "destination AS mart", "year", "month", "double(row_count) AS amount"
    )
    return read_combined_marts(snapshot).unionByName(
        row_counts, allowMissingColumns=True
    )


def late_rows_mart_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    last_refresh: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Incrementally update the store mart with newly loaded lines, and return the changed groups.

    Processed files are tracked with the mart, and only new files are read, regardless of their lines' load times.
    If the mart is missing, another job has written to it or a tracked file has changed, it is first rebuilt from
    the lines whose load time is null or before ``last_refresh``.
    """
    files = materialize(list_files(spark, input_path(data_dir, "invoice_lines")))
    with TableStore(spark, store_dir).transaction() as changes:
        if (
            changes.note(STORE_SALES) == APPLIED_FILES.name
            and changes.read(APPLIED_FILES).subtract(files).isEmpty()
        ):
            new_lines = _read_lines(files.subtract(changes.read(APPLIED_FILES)))
        else:
            lines = _read_lines(files)
            is_new = F.col("created_at") >= F.lit(last_refresh.isoformat()).cast(
                "timestamp_ntz"
            )
            changes.replace(
                STORE_SALES,
                marts.store_sales(lines.filter(F.isnull("created_at") | ~is_new)),
            )
            new_lines = lines.filter(is_new)
        changed_groups = update_store_mart(changes, new_lines)
        changes.replace(APPLIED_FILES, files)
        changes.leave_note(STORE_SALES, APPLIED_FILES.name)
        return changed_groups


def _read_lines(files: DataFrame) -> DataFrame:
    # Safe to collect: Spark keeps a scan's file listing on the driver anyway.
    paths = [escape_glob(row.path) for row in files.select("path").collect()]
    return files.sparkSession.read.schema(SALES.schema).parquet(*paths)


def _summarize_months(snapshot: Snapshot) -> DataFrame:
    live = snapshot.read(SALES).withColumn("destination", F.lit("live"))
    archived = snapshot.read(SALES_ARCHIVE).withColumn("destination", F.lit("archive"))
    return (
        live.unionByName(archived)
        .groupBy(*year_and_month("ordered_on"), "destination")
        .agg(
            F.count("*").alias("row_count"),
            finite_sum("sales_dollars").alias("total_sales"),
        )
    )


def _months_between(start: int, end: int) -> int:
    """Return the number of months between two YYYYMM integers, such as 202401."""
    return (end // 100 - start // 100) * 12 + end % 100 - start % 100
