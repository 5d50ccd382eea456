"""Data quality reports on the sales tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.dates import year_and_month
from salescast.functions.numeric import finite, finite_sum, round_sum
from salescast.operators.conform import nullify_non_finite, with_validation_errors
from salescast.runtime import materialize
from salescast.schemas import SALES_COLUMNS, SALES_FIELDS

# Amounts from two sources match if they are within half a cent.
DOLLAR_TOLERANCE = 0.005


def profile_table(df: DataFrame, date_col: str, county_col: str) -> DataFrame:
    """Return one row with the table's size, date range and distinct county and county-day counts."""
    county_day_counts = df.groupBy(date_col, county_col).count()
    has_date_and_county = F.isnotnull(date_col) & F.isnotnull(county_col)
    return county_day_counts.agg(
        _sum_or_zero(F.col("count")).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(county_col).alias("counties"),
        F.count_if(has_date_and_county).alias("county_days"),
        _sum_or_zero(F.when(~has_date_and_county, F.col("count"))).alias(
            "unplaced_rows"
        ),
    )


def sketch_distinct_counts(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct invoice ids, stores and products per county and year in one pass.

    Each HyperLogLog sketch uses up to ``2 ** precision`` registers; 14 gives a standard error under 1%.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        value_hash = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, precision))

    return sales.groupBy(
        F.col("county_name").alias("county"), F.year("ordered_on").alias("year")
    ).agg(
        F.count("*").alias("line_count"),
        estimate_distinct("invoice_id").alias("invoice_ids"),
        estimate_distinct("store_no").alias("stores"),
        estimate_distinct("im_desc").alias("products"),
    )


def count_rule_violations(sales: DataFrame) -> DataFrame:
    """Count invalid lines and sum their sales per column and validation rule."""
    violation = F.split("fault", ":")
    return (
        with_validation_errors(sales, SALES_FIELDS)
        .filter("faults <> ''")
        .select(F.explode(F.split("faults", ",")).alias("fault"), "sales_dollars")
        .groupBy(violation[0].alias("column_name"), violation[1].alias("broken_rule"))
        .agg(
            F.count("*").alias("line_count"),
            finite_sum("sales_dollars").alias("total_sales"),
        )
    )


def count_monthly_duplicates(sales: DataFrame) -> DataFrame:
    """Report monthly totals of duplicate lines, their dollars and invoice ids with conflicting versions."""
    versions = nullify_non_finite(sales).groupBy(SALES_COLUMNS).count()
    invoice_stats = versions.groupBy(*year_and_month("ordered_on"), "invoice_id").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("versions"),
        F.sum(F.col("sales_dollars") * (F.col("count") - 1)).alias("surplus_dollars"),
    )
    return invoice_stats.groupBy("year", "month").agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.sum(F.col("rows") - F.col("versions")).alias("surplus_copies"),
        _sum_or_zero(F.col("surplus_dollars")).alias("surplus_dollars"),
        F.count_if(F.col("versions") > 1).alias("conflicting_invoices"),
    )


def compute_load_delays(sales: DataFrame, usual_days: int) -> DataFrame:
    """Compute load delay statistics per month of sale. Lines delayed by more than ``usual_days`` are late."""
    delay_days = F.datediff(F.to_date("created_at"), "ordered_on")
    is_late = delay_days > usual_days
    return sales.groupBy(year_and_month("ordered_on")).agg(
        F.count("*").alias("line_count"),
        F.count_if(delay_days.isNull()).alias("untimed_lines"),
        F.count_if(is_late).alias("late_lines"),
        _sum_or_zero(F.when(is_late, finite("sales_dollars"))).alias("late_dollars"),
        F.avg(delay_days).alias("mean_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )


def reconcile(base: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the invoice ids on which two sales tables disagree, using one aggregation instead of an outer join."""

    def select_amounts(sales: DataFrame, is_base: bool) -> DataFrame:
        amounts = sales.select(
            "invoice_id",
            finite("sales_dollars").alias("dollars"),
            F.lit(is_base).alias("is_base"),
        )
        return amounts.filter(F.isnotnull("invoice_id"))

    is_base = F.col("is_base")
    totals = (
        select_amounts(base, True)
        .unionByName(select_amounts(warehouse, False))
        .groupBy("invoice_id")
        .agg(
            F.count_if(is_base).alias("base_rows"),
            F.count_if(~is_base).alias("warehouse_rows"),
            _sum_or_zero(F.when(is_base, F.col("dollars"))).alias("base_dollars"),
            _sum_or_zero(F.when(~is_base, F.col("dollars"))).alias("warehouse_dollars"),
        )
    )
    difference = F.abs(F.col("base_dollars") - F.col("warehouse_dollars"))
    finding = (
        F.when(F.col("warehouse_rows") == 0, "base_only")
        .when(F.col("base_rows") == 0, "warehouse_only")
        .when(F.col("base_rows") != F.col("warehouse_rows"), "count_differs")
        .when(
            (difference > 0) & (round_sum(difference) > DOLLAR_TOLERANCE),
            "dollars_differ",
        )
    )
    return totals.select(
        "invoice_id", finding.alias("finding"), *totals.columns[1:]
    ).dropna(subset="finding")


def find_store_name_conflicts(sales: DataFrame) -> DataFrame:
    """Return the store number and name pairs that do not map one-to-one."""
    pairs = materialize(
        sales.groupBy("store_no", "store_name").agg(
            F.min("ordered_on").alias("first_date"),
            F.max("ordered_on").alias("last_date"),
            F.count("*").alias("line_count"),
            finite_sum("sales_dollars").alias("total_sales"),
        )
    )
    stores_per_name = pairs.groupBy("store_name").agg(
        F.count("*").alias("stores_with_name")
    )
    names_per_store = pairs.groupBy("store_no").agg(
        F.count("*").alias("names_of_store")
    )
    return (
        pairs.join(stores_per_name, "store_name")
        .join(names_per_store, "store_no")
        .filter(F.greatest("stores_with_name", "names_of_store") > 1)
        .select(
            "store_no",
            "store_name",
            "stores_with_name",
            "names_of_store",
            *pairs.columns[2:]
        )
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
