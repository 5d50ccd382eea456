"""County population estimates and their joins to sales.

The population table mixes states, counties and cities, and can hold several estimates for one county and
year. Sales are always aggregated first, so no join here runs on individual invoice lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.numeric import finite_sum, finite_sum_or_zero, per_unit

COUNTY_YEAR = ["county_fips_code", "year"]


def filter_county_estimates(population: DataFrame) -> DataFrame:
    """Return all county-level estimates with a county code and year, whether current or not."""
    counties = population.filter(F.col("geography_type") == "County")
    return counties.withColumnRenamed("estimate_year", "year").dropna(
        subset=COUNTY_YEAR
    )


def county_population(population: DataFrame) -> DataFrame:
    """Return one ``population`` per county and year, preferring current estimates, then the latest loaded."""
    priority = F.struct(F.coalesce("is_current_annual_est", F.lit(False)), "id")
    return (
        filter_county_estimates(population)
        .filter(F.isnotnull("estimate"))
        .groupBy(COUNTY_YEAR)
        .agg(
            F.max_by("geography_area", priority).alias("county"),
            F.max_by("estimate", priority).alias("population"),
        )
    )


def compute_yearly_trends(population: DataFrame) -> DataFrame:
    """Compute each county's year-over-year population change, which is null if the previous year is missing."""
    window = Window.partitionBy("county_fips_code").orderBy("year")
    has_previous_year = F.lag("year").over(window) == F.col("year").cast("bigint") - 1
    change = F.col("population").cast("bigint") - F.col("previous_population")
    return (
        county_population(population)
        .withColumn(
            "previous_population",
            F.when(has_previous_year, F.lag("population").over(window)),
        )
        .withColumns(
            {
                "yearly_change": change,
                "growth_rate": F.try_divide(change, "previous_population"),
            }
        )
    )


def sales_per_capita(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Compute total and per-capita sales by county, product and year."""
    totals = sales.groupBy(
        "county_fips_code",
        F.col("im_desc").alias("product"),
        F.year("ordered_on").alias("year"),
    ).agg(finite_sum("sales_dollars").alias("total_sales"))
    return totals.join(county_population(population), COUNTY_YEAR, "left").select(
        *totals.columns,
        F.col("population").alias("county_population"),
        per_unit(F.col("total_sales"), F.col("population")).alias("sales_per_capita"),
    )


def with_population(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Add population, its yearly growth and sales per thousand residents to a series keyed by county code."""
    daily_with_year = daily.withColumn("year", F.year("ds"))
    return daily_with_year.join(
        compute_yearly_trends(population).drop("county"), COUNTY_YEAR, "left"
    ).select(
        *daily.columns,
        "population",
        F.col("growth_rate").alias("population_growth"),
        per_unit(1000 * F.col("y"), F.col("population")).alias("y_per_1000"),
    )


def audit_population_join(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Report the number of matching estimates and the sales overcounted by join fan-out, per county and year."""
    sales_totals = sales.groupBy(
        "county_fips_code", F.year("ordered_on").alias("year")
    ).agg(
        F.count("*").alias("line_count"),
        finite_sum_or_zero("sales_dollars").alias("total_sales"),
    )
    estimate_counts = (
        filter_county_estimates(population)
        .groupBy(COUNTY_YEAR)
        .agg(
            F.count("*").alias("estimate_rows"),
            F.count_distinct(F.struct("estimate")).alias("distinct_estimates"),
        )
    )
    match_count = F.col("estimate_rows")
    finding = (
        F.when(match_count == 0, "unmatched")
        .when(match_count == 1, "ok")
        .when(F.col("distinct_estimates") == 1, "multiplied")
        .otherwise("conflicting")
    )
    excess_sales = F.when(
        match_count > 1, F.col("total_sales") * (match_count - 1)
    ).otherwise(0.0)
    return (
        sales_totals.join(estimate_counts, COUNTY_YEAR, "left")
        .fillna(0, ["estimate_rows", "distinct_estimates"])
        .withColumns({"finding": finding, "excess_sales": excess_sales})
    )
