"""Extracts and samples of the sales tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.operators.conform import nullify_non_finite
from salescast.operators.evaluation import LINE_DESCRIPTION
from salescast.operators.ordering import with_row_numbers
from salescast.operators.sampling import sample_lines, sample_invoices
from salescast.sources.inputs import read_invoice_lines, read_warehouse_lines
from salescast.sources.store import TableStore
from salescast.tables import SALES

log = logging.getLogger(__name__)

WAREHOUSE_EXTRACT = replace(SALES, name="warehouse_extract", schema=None)
DEVELOPMENT_SAMPLE = replace(SALES, name="development_sample")


def warehouse_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """Write an extract of the public warehouse table for ``period``, using the sales table's column names."""
    lines = read_warehouse_lines(spark, data_dir).filter(period.contains("ordered_on"))
    return TableStore(spark, store_dir).replace(
        WAREHOUSE_EXTRACT, nullify_non_finite(lines)
    )


def base_range_extract(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Return the stored sales for ``period``, with ``row_no`` assigned in date order."""
    lines = nullify_non_finite(
        read_invoice_lines(spark, data_dir).filter(period.contains("ordered_on"))
    )
    numbered = with_row_numbers(lines, ["ordered_on", "id"], "row_no")
    row_count, first_date, last_date = numbered.agg(
        F.count("*"), F.min("ordered_on"), F.max("ordered_on")
    ).first()
    log.info(
        "Extracted %d lines from %s to %s, with the columns %s",
        row_count,
        first_date,
        last_date,
        lines.columns,
    )
    return numbered.select("row_no", *lines.columns)


def scoring_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a small deterministic sample of invoice lines for spot-checking a scorer."""
    lines = read_invoice_lines(spark, data_dir).select(
        "id", *LINE_DESCRIPTION, "sales_dollars"
    )
    return nullify_non_finite(sample_lines(lines, size))


def development_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible sample of the sales table for job and model development."""
    sample = nullify_non_finite(
        sample_invoices(read_invoice_lines(spark, data_dir), fraction, seed)
    )
    return (
        TableStore(spark, store_dir)
        .replace(DEVELOPMENT_SAMPLE, sample)
        .drop("created_at")
    )
