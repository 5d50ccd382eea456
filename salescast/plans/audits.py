"""Data quality audit jobs for the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import profiling
from salescast.operators.population import audit_population_join
from salescast.sources.inputs import (
    read_input,
    read_invoice_lines,
    read_population,
    read_warehouse_lines,
)

# Tables to profile, as (table name, date column, county column).
_PROFILED_TABLES = (
    ("invoice_lines", "ordered_on", "county_name"),
    ("warehouse_lines", "date", "county"),
    ("population_estimates", "estimate_as_of", "county_fips_code"),
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, date range and county coverage of the three input tables."""
    profiles = (
        profiling.profile_table(
            read_input(spark, data_dir, name), date_col, county_col
        ).select(F.lit(name).alias("table_name"), "*")
        for name, date_col, county_col in _PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct invoice ids, stores and products per county and year."""
    return profiling.sketch_distinct_counts(read_invoice_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines and the amount by which they inflate each month's sales."""
    return profiling.count_monthly_duplicates(read_invoice_lines(spark, data_dir))


def load_delay_report(
    spark: SparkSession, data_dir: str, usual_days: int = 3
) -> DataFrame:
    """Report load delays per month, which show how long late-arriving data keeps changing the mart totals."""
    return profiling.compute_load_delays(
        read_invoice_lines(spark, data_dir), usual_days
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoice lines that differ between the stored sales table and the public warehouse."""
    return profiling.reconcile(
        read_invoice_lines(spark, data_dir), read_warehouse_lines(spark, data_dir)
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each sales table constraint in the public warehouse's lines, as a pre-merge check."""
    return profiling.count_rule_violations(read_warehouse_lines(spark, data_dir))


def store_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stores that the store mart merges under one name or splits across several."""
    return profiling.find_store_name_conflicts(read_invoice_lines(spark, data_dir))


def population_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the county mart's population join for unmatched or overcounted sales, per county and year."""
    return audit_population_join(
        read_invoice_lines(spark, data_dir), read_population(spark, data_dir)
    )
