"""Jobs that build the three data marts and other aggregate reports from the sales table."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import marts, population
from salescast.operators.ordering import with_row_numbers
from salescast.runtime import map_concurrently
from salescast.sources.inputs import read_invoice_lines, read_population
from salescast.sources.store import Snapshot, Table, TableStore, Transaction
from salescast.tables import (
    COUNTY_PRICES,
    COUNTY_SALES,
    MARTS,
    POPULATION,
    SALES,
    STORE_SALES,
    all_sales,
)

STORE_SALES_BY_ID = Table(
    "store_sales_by_id", period=STORE_SALES.period, sorted_by=("store_no",)
)

# Schema of the combined report, and the mapping from mart columns to report columns.
_COMBINED_TYPES = {
    "place": "string",
    "item": "string",
    "year": "int",
    "month": "int",
    "county_population": "int",
    "amount": "double",
}
_COMBINED_NAMES = {
    "county": "place",
    "store": "place",
    "product": "item",
    "category": "item",
    "total_sales": "amount",
    "average_price_per_liter": "amount",
}


def derive_marts(sales: DataFrame, estimates: DataFrame) -> dict[Table, DataFrame]:
    """Return the DataFrame for each mart, keyed by table."""
    return {
        COUNTY_SALES: marts.county_sales(sales, estimates),
        STORE_SALES: marts.store_sales(sales),
        COUNTY_PRICES: marts.county_prices(sales),
    }


def build_marts(
    changes: Transaction, target_marts: Sequence[Table] = MARTS
) -> dict[str, int]:
    """Rebuild marts concurrently from the base tables and the archive, and return their row counts."""
    mart_dfs = derive_marts(all_sales(changes), changes.read(POPULATION))
    written = map_concurrently(
        changes.spark, lambda mart: changes.replace(mart, mart_dfs[mart]), target_marts
    )
    return {
        mart.name: result.count
        for mart, result in zip(target_marts, written, strict=True)
    }


def has_marts(snapshot: Snapshot) -> bool:
    """Return whether the population table and all marts exist. If so, the marts must be kept in sync with sales."""
    return all(map(snapshot.exists, (POPULATION, *MARTS)))


def update_marts_incrementally(
    changes: Transaction, new_lines: DataFrame, estimates: DataFrame
) -> None:
    """Update the marts from newly loaded lines alone. Only the affected partitions are rewritten."""
    months = SALES.periods_of(new_lines)
    if not months:
        return
    existing = {
        mart: changes.read(mart, _get_partitions_for_months(mart, months))
        for mart in MARTS
    }
    deltas = derive_marts(new_lines, estimates)
    merged = {
        COUNTY_SALES: marts.merge_sales_totals(
            existing[COUNTY_SALES], deltas[COUNTY_SALES], marts.COUNTY_SALES_KEY
        ),
        STORE_SALES: marts.merge_sales_totals(
            existing[STORE_SALES], deltas[STORE_SALES], marts.STORE_SALES_KEY
        ),
        COUNTY_PRICES: marts.merge_price_averages(
            existing[COUNTY_PRICES], deltas[COUNTY_PRICES]
        ),
    }
    _replace_months(changes, months, merged)


def rebuild_mart_months(changes: Transaction, months: Collection[int]) -> None:
    """Fully recompute the mart partitions that contain ``months``. Required after lines have been deleted."""
    estimates = changes.read(POPULATION)
    full_year_months = [
        100 * year + month
        for year in _get_partitions_for_months(COUNTY_SALES, months)
        for month in range(1, 13)
    ]
    monthly, yearly = (
        derive_marts(all_sales(changes, periods), estimates)
        for periods in (months, full_year_months)
    )
    _replace_months(changes, months, monthly | {COUNTY_SALES: yearly[COUNTY_SALES]})


def combine_marts(
    mart_dfs: Mapping[Table, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union marts into a common schema of ``mart``, ``place``, ``item``, period, population and ``amount``."""

    def to_common_schema(mart: Table) -> DataFrame:
        renamed = mart_dfs[mart].withColumnsRenamed(_COMBINED_NAMES)
        common_columns = [
            (
                F.col(name)
                if name in renamed.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in _COMBINED_TYPES.items()
        ]
        return renamed.select(
            F.lit(mart.name).alias("mart"), *common_columns, *extra_columns
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, mart_dfs))


def read_combined_marts(snapshot: Snapshot) -> DataFrame:
    """Read the three marts from a snapshot and union them with ``combine_marts``."""
    return combine_marts({mart: snapshot.read(mart) for mart in MARTS})


def county_sales_mart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    one_estimate: bool = False,
) -> DataFrame:
    """Rebuild the mart of yearly sales per county and product, with the county's population.

    A sale is counted once per population estimate for its county and year, unless ``one_estimate`` is set.
    """
    mart_df = marts.county_sales(
        read_invoice_lines(spark, data_dir),
        read_population(spark, data_dir),
        one_estimate,
    )
    return TableStore(spark, store_dir).replace(COUNTY_SALES, mart_df)


def store_sales_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of monthly sales per store name and product."""
    mart_df = marts.store_sales(read_invoice_lines(spark, data_dir))
    return TableStore(spark, store_dir).replace(STORE_SALES, mart_df)


def county_prices_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of average prices per litre by county, month and category."""
    mart_df = marts.county_prices(read_invoice_lines(spark, data_dir))
    return (
        TableStore(spark, store_dir)
        .replace(COUNTY_PRICES, mart_df)
        .drop("priced_lines")
    )


def store_sales_by_id(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild monthly sales per store and product, grouping by ``store_no`` to separate stores with the same name."""
    mart_df = marts.store_sales(read_invoice_lines(spark, data_dir), "store_no")
    return TableStore(spark, store_dir).replace(STORE_SALES_BY_ID, mart_df)


def marts_in_report_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each mart as ``<mart>_report``, with a ``row_no`` column for the report's sort order."""
    mart_dfs = derive_marts(
        read_invoice_lines(spark, data_dir), read_population(spark, data_dir)
    )
    with TableStore(spark, store_dir).transaction() as changes:

        def write_report(mart: Table) -> tuple[Table, DataFrame]:
            numbered = with_row_numbers(mart_dfs[mart], _report_order(mart), "row_no")
            return (
                mart,
                changes.replace(
                    Table(f"{mart.name}_report", sorted_by=("row_no",)), numbered
                ).rows,
            )

        return combine_marts(
            dict(map_concurrently(spark, write_report, MARTS)), "row_no"
        )


def store_top_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the best-selling products per store and year."""
    return marts.get_top_products(read_invoice_lines(spark, data_dir), top)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and spread of prices per litre, to complement the price mart's averages."""
    return marts.compute_price_quantiles(read_invoice_lines(spark, data_dir))


def county_sales_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly per-capita sales by county and product, using one population estimate to avoid double counting."""
    return population.sales_per_capita(
        read_invoice_lines(spark, data_dir), read_population(spark, data_dir)
    )


def population_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's population and its year-over-year change."""
    return population.compute_yearly_trends(read_population(spark, data_dir))


def _get_partitions_for_months(mart: Table, months: Collection[int]) -> Collection[int]:
    """Return the partitions of ``mart`` that contain ``months``."""
    return {month // 100 for month in months} if mart == COUNTY_SALES else months


def _replace_months(
    changes: Transaction, months: Collection[int], mart_dfs: Mapping[Table, DataFrame]
) -> None:
    def overwrite_partitions(mart: Table) -> None:
        changes.replace_periods(
            mart, _get_partitions_for_months(mart, months), mart_dfs[mart]
        )

    map_concurrently(changes.spark, overwrite_partitions, MARTS)


def _report_order(mart: Table) -> list[Column]:
    """Return the sort keys: place and period, then sales descending where present. Nulls sort as the largest value."""
    asc, desc = F.asc_nulls_last, F.desc_nulls_first
    return {
        COUNTY_SALES: [
            asc("county"),
            asc("year"),
            desc("total_sales"),
            asc("product"),
            asc("county_population"),
        ],
        STORE_SALES: [
            asc("store"),
            asc("year"),
            asc("month"),
            desc("total_sales"),
            asc("product"),
        ],
        COUNTY_PRICES: [asc("county"), asc("year"), asc("month"), asc("category")],
    }[mart]
