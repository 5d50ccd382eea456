"""DuckDB SQL equivalents of the mart jobs, defined over the input tables."""


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


DOLLARS = f"sum({finite('sales_dollars')})"


def _county_sales_sql(sales: str, population: str) -> str:
    return f"""
    SELECT county_name AS county, im_desc AS product, {DOLLARS} AS total_sales,
           year(ordered_on)::int AS year, p.estimate AS county_population
    FROM {sales} s
    LEFT JOIN {population} p
      ON p.geography_type = 'County'
     AND p.county_fips_code = s.county_fips_code
     AND p.estimate_year = year(s.ordered_on)
    GROUP BY ALL"""


def _store_sales_sql(sales: str, extra_group_key: str = "") -> str:
    return f"""
    SELECT {extra_group_key} store_name AS store, im_desc AS product, {DOLLARS} AS total_sales,
           year(ordered_on)::int AS year, month(ordered_on)::int AS month
    FROM {sales}
    GROUP BY ALL"""


def _county_prices_sql(sales: str) -> str:
    return f"""
    SELECT county_name AS county, year(ordered_on)::int AS year, month(ordered_on)::int AS month,
           category_name AS category, avg({finite('sales_dollars')} / sales_liters) AS average_price_per_liter
    FROM {sales}
    WHERE isfinite(sales_liters) AND sales_liters > 0
    GROUP BY ALL"""


def combined_marts_sql(sales: str, population: str) -> str:
    """Return SQL that builds the three marts from the given base tables and unions them under a common schema."""
    return f"""
    SELECT 'county_sales' AS mart, county AS place, product AS item, year, NULL::int AS month,
           county_population, total_sales AS amount
    FROM ({_county_sales_sql(sales, population)})
    UNION ALL
    SELECT 'store_sales', store, product, year, month, NULL, total_sales FROM ({_store_sales_sql(sales)})
    UNION ALL
    SELECT 'county_prices', county, category, year, month, NULL, average_price_per_liter
    FROM ({_county_prices_sql(sales)})"""


COUNTY_SALES = _county_sales_sql("invoice_lines", "population_estimates")
STORE_SALES = _store_sales_sql("invoice_lines")
STORE_SALES_BY_ID = _store_sales_sql("invoice_lines", "store_no,")
COUNTY_PRICES = _county_prices_sql("invoice_lines")
COMBINED_MARTS = combined_marts_sql("invoice_lines", "population_estimates")

TOP_PRODUCTS = """
    SELECT *, rank() OVER (PARTITION BY store, year ORDER BY total_sales DESC)::int AS sales_rank
    FROM (
        SELECT store_name AS store, year(ordered_on)::int AS year, im_desc AS product,
               round(sum(sales_dollars::decimal(30, 8)), 2)::double AS total_sales
        FROM invoice_lines
        WHERE isfinite(sales_dollars)
        GROUP BY ALL
    )
    QUALIFY sales_rank <= 10"""

COUNTY_POPULATION = """
    SELECT county_fips_code, estimate_year AS year, geography_area AS county, estimate AS population
    FROM population_estimates
    WHERE geography_type = 'County'
      AND county_fips_code IS NOT NULL AND estimate_year IS NOT NULL AND estimate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY county_fips_code, estimate_year ORDER BY is_current_annual_est IS TRUE DESC, id DESC
    ) = 1"""

SALES_PER_CAPITA = f"""
    SELECT s.*, population AS county_population,
           CASE WHEN population > 0 THEN total_sales / population END AS sales_per_capita
    FROM (
        SELECT county_fips_code, im_desc AS product, year(ordered_on)::int AS year, {DOLLARS} AS total_sales
        FROM invoice_lines
        GROUP BY ALL
    ) s
    LEFT JOIN ({COUNTY_POPULATION}) USING (county_fips_code, year)"""

POPULATION_TRENDS = f"""
    WITH chosen AS ({COUNTY_POPULATION})
    SELECT this.*, prior.population AS previous_population,
           this.population::bigint - prior.population AS yearly_change,
           yearly_change / nullif(prior.population, 0) AS growth_rate
    FROM chosen this
    LEFT JOIN chosen prior ON prior.county_fips_code = this.county_fips_code AND prior.year = this.year::bigint - 1"""
