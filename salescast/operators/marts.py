"""Aggregate the sales table into reporting marts.

String keys are compared exactly and null keys form their own group. Null and non-finite amounts are
ignored, and a group with no valid amounts has a null total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.dates import year_and_month
from salescast.functions.numeric import finite, finite_sum, per_unit, round_to_cents
from salescast.operators.population import (
    COUNTY_YEAR,
    filter_county_estimates,
    county_population,
)

COUNTY_SALES_KEY = ["county", "product", "year", "county_population"]
STORE_SALES_KEY = ["store", "product", "year", "month"]
COUNTY_PRICES_KEY = ["county", "year", "month", "category"]


def county_sales(
    sales: DataFrame, population: DataFrame, one_estimate: bool = False
) -> DataFrame:
    """Aggregate yearly sales dollars by county and product, joined with the county's population.

    A sale is counted once per population estimate for its county and year, or once if there is none. Two equal
    estimates therefore double a total, and two different ones produce two rows. ``one_estimate`` avoids
    this fan-out by using only the current estimate.
    """
    if one_estimate:
        estimates = county_population(population).withColumnRenamed(
            "population", "estimate"
        )
    else:
        estimates = filter_county_estimates(population)
    estimate_counts = estimates.groupBy(
        *COUNTY_YEAR, F.col("estimate").alias("county_population")
    ).count()
    totals = sales.groupBy(
        F.col("county_name").alias("county"),
        F.col("im_desc").alias("product"),
        F.year("ordered_on").alias("year"),
        "county_fips_code",
    ).agg(finite_sum("sales_dollars").alias("dollars"))
    return (
        totals.join(estimate_counts, COUNTY_YEAR, "left")
        .groupBy(COUNTY_SALES_KEY)
        .agg(
            F.sum(F.col("dollars") * F.coalesce("count", F.lit(1))).alias("total_sales")
        )
        .select("county", "product", "total_sales", "year", "county_population")
    )


def aggregate_monthly_store_sales(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``total_sales`` and ``line_count`` by store name, product, month and any ``extra_keys``."""
    return sales.groupBy(
        *extra_keys,
        F.col("store_name").alias("store"),
        F.col("im_desc").alias("product"),
        *year_and_month("ordered_on"),
    ).agg(
        finite_sum("sales_dollars").alias("total_sales"),
        F.count("*").alias("line_count"),
    )


def store_sales(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate monthly sales dollars by store name and product. Pass ``store_no`` to separate stores that share a name."""
    return aggregate_monthly_store_sales(sales, *extra_keys).select(
        *extra_keys, "store", "product", "total_sales", "year", "month"
    )


def county_prices(sales: DataFrame) -> DataFrame:
    """Compute the mean price per liter by county, month and category, weighting all invoice lines equally.

    ``priced_lines`` counts the lines in each mean, so that it can be updated incrementally.
    """
    return (
        _filter_positive_volume(sales)
        .groupBy(
            F.col("county_name").alias("county"),
            *year_and_month("ordered_on"),
            F.col("category_name").alias("category"),
        )
        .agg(
            F.avg(_price_per_liter()).alias("average_price_per_liter"),
            F.count(_price_per_liter()).alias("priced_lines"),
        )
    )


def compute_price_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of price per liter, with a rank error of ``1 / accuracy``."""
    priced = (
        _filter_positive_volume(sales)
        .withColumn("price", _price_per_liter())
        .filter(F.isnotnull("price"))
    )
    quantiles = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return priced.groupBy(
        F.col("county_name").alias("county"),
        F.year("ordered_on").alias("year"),
        F.col("category_name").alias("category"),
    ).agg(
        F.count("*").alias("line_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p10", "p50", "p90"])
        ),
    )


def get_top_products(sales: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products by sales for each store name and year. Products that tie to the cent share a rank."""
    totals = sales.groupBy(
        F.col("store_name").alias("store"),
        F.year("ordered_on").alias("year"),
        F.col("im_desc").alias("product"),
    ).agg(round_to_cents(finite_sum("sales_dollars")).alias("total_sales"))
    # Spark applies the rank limit in every task before the shuffle, so few rows are shuffled even for a large store.
    rank_window = Window.partitionBy("store", "year").orderBy(F.desc("total_sales"))
    ranked = totals.filter(F.isnotnull("total_sales")).withColumn(
        "sales_rank", F.rank().over(rank_window)
    )
    return ranked.filter(F.col("sales_rank") <= top)


def merge_sales_totals(
    existing: DataFrame, incoming: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add the ``total_sales`` of new invoice lines to the existing mart rows."""
    return _merge_groups(
        existing, incoming, key_cols, F.sum("total_sales").alias("total_sales")
    )


def merge_price_averages(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the ``county_prices`` of new invoice lines into the existing mart rows, weighting means by line count."""
    price = F.col("average_price_per_liter")
    line_count = F.col("priced_lines")
    mean = F.when(
        F.count(price) > 1, F.try_divide(F.sum(price * line_count), F.sum(line_count))
    ).otherwise(F.max(price))
    return _merge_groups(
        existing,
        incoming,
        COUNTY_PRICES_KEY,
        mean.alias("average_price_per_liter"),
        F.sum(line_count).alias("priced_lines"),
    )


def compute_store_month_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the store mart inserts and updates from merging the ``aggregate_monthly_store_sales`` of new lines."""
    join_condition = [
        incoming[name].eqNullSafe(existing[name]) for name in STORE_SALES_KEY
    ]
    old_total = existing["total_sales"]
    increment = incoming["total_sales"]
    return incoming.join(existing, join_condition, "left").select(
        *(incoming[name] for name in STORE_SALES_KEY),
        incoming["line_count"].alias("new_lines"),
        old_total.alias("old_total"),
        F.coalesce(old_total + increment, old_total, increment).alias("new_total"),
        F.when(existing["id"].isNull(), "inserted")
        .otherwise("updated")
        .alias("outcome"),
    )


def _merge_groups(
    existing: DataFrame, incoming: DataFrame, key_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Union and re-aggregate by key. Untouched groups keep their ``id`` and ``created_at``; others are stored as new rows."""
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    return combined.groupBy(key_cols).agg(
        *agg_exprs,
        F.when(F.count("id") == F.count("*"), F.max("id")).alias("id"),
        F.max("created_at").alias("created_at"),
    )


def _filter_positive_volume(sales: DataFrame) -> DataFrame:
    # The plain comparison is the part of the predicate that can be pushed down to Parquet.
    return sales.filter(
        (F.col("sales_liters") > 0) & finite("sales_liters").isNotNull()
    )


def _price_per_liter() -> Column:
    return per_unit(finite("sales_dollars"), F.col("sales_liters"))
