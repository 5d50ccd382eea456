"""DuckDB SQL for the audit reports, run against the input tables."""

from salescast.plans.extracts_sql import RENAMED_WAREHOUSE_LINES
from salescast.plans.loads_sql import FINITE_SALES_COLUMNS
from salescast.plans.marts_sql import DOLLARS, finite
from salescast.schemas import SALES_FIELDS, Field


def _profile_sql(table: str, date_col: str, county_col: str) -> str:
    keys_not_null = f"{date_col} IS NOT NULL AND {county_col} IS NOT NULL"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*)::int FROM (DESCRIBE {table})) AS column_count,
           min({date_col}) AS first_date, max({date_col}) AS last_date, count(DISTINCT {county_col}) AS counties,
           count(DISTINCT ({county_col}, {date_col})) FILTER ({keys_not_null}) AS county_days,
           count(*) FILTER (NOT ({keys_not_null})) AS unplaced_rows
    FROM {table}"""


def _violations_sql(field: Field) -> str:
    return f"""
    SELECT '{field.name}' AS column_name, if({field.name} IS NULL, 'required', 'too_long') AS broken_rule,
           count(*) AS line_count, {DOLLARS} AS total_sales
    FROM lines
    WHERE ({field.required} AND {field.name} IS NULL) OR length({field.name}::varchar) > {field.limit or "NULL"}
    GROUP BY broken_rule"""


RULE_VIOLATIONS = f"WITH lines AS ({RENAMED_WAREHOUSE_LINES})" + " UNION ALL ".join(
    map(_violations_sql, SALES_FIELDS)
)

TABLE_PROFILES = f"""
    {_profile_sql("invoice_lines", "ordered_on", "county_name")}
    UNION ALL {_profile_sql("warehouse_lines", "date", "county")}
    UNION ALL {_profile_sql("population_estimates", "estimate_as_of", "county_fips_code")}"""

MONTHLY_DUPLICATES = f"""
    WITH versions AS (
        SELECT {FINITE_SALES_COLUMNS}, count(*) AS copies FROM invoice_lines GROUP BY ALL
    ), marked AS (
        SELECT *, count(*) OVER (PARTITION BY invoice_id, date_trunc('month', ordered_on)) > 1 AS conflicts
        FROM versions
    )
    SELECT year(ordered_on)::int AS year, month(ordered_on)::int AS month,
           sum(copies)::bigint AS row_count, count(*) AS distinct_rows, sum(copies - 1)::bigint AS surplus_copies,
           sum((copies - 1) * coalesce(sales_dollars, 0)) AS surplus_dollars,
           count(DISTINCT invoice_id) FILTER (conflicts) AS conflicting_invoices
    FROM marked
    GROUP BY ALL"""

LOAD_DELAYS = f"""
    SELECT year(ordered_on)::int AS year, month(ordered_on)::int AS month, count(*) AS line_count,
           count(*) - count(created_at) AS untimed_lines, count(*) FILTER (delay > 3) AS late_lines,
           coalesce(sum({finite("sales_dollars")}) FILTER (delay > 3), 0) AS late_dollars,
           avg(delay) AS mean_delay_days, max(delay)::int AS max_delay_days
    FROM (SELECT *, created_at::date - ordered_on AS delay FROM invoice_lines)
    GROUP BY ALL"""

SOURCE_DISAGREEMENTS = f"""
    WITH base AS (
        SELECT invoice_id, count(*) AS n, {DOLLARS} AS dollars FROM invoice_lines GROUP BY ALL
    ), warehouse AS (
        SELECT invoice_and_item_number AS invoice_id, count(*) AS n, sum({finite("sale_dollars")}) AS dollars
        FROM warehouse_lines
        WHERE invoice_and_item_number IS NOT NULL
        GROUP BY ALL
    ), sides AS (
        SELECT invoice_id, coalesce(b.n, 0) AS base_rows, coalesce(w.n, 0) AS warehouse_rows,
               coalesce(b.dollars, 0) AS base_dollars, coalesce(w.dollars, 0) AS warehouse_dollars
        FROM base b FULL JOIN warehouse w USING (invoice_id)
    )
    SELECT invoice_id,
           CASE WHEN warehouse_rows = 0 THEN 'base_only'
                WHEN base_rows = 0 THEN 'warehouse_only'
                WHEN base_rows <> warehouse_rows THEN 'count_differs'
                WHEN abs(base_dollars - warehouse_dollars) > 0.005 THEN 'dollars_differ' END AS finding,
           * EXCLUDE (invoice_id)
    FROM sides
    WHERE finding IS NOT NULL"""

STORE_NAME_CONFLICTS = f"""
    SELECT store_no, store_name,
           count(*) OVER (PARTITION BY store_name) AS stores_with_name,
           count(*) OVER (PARTITION BY store_no) AS names_of_store,
           min(ordered_on) AS first_date, max(ordered_on) AS last_date,
           count(*) AS line_count, {DOLLARS} AS total_sales
    FROM invoice_lines
    GROUP BY store_no, store_name
    QUALIFY stores_with_name > 1 OR names_of_store > 1"""

POPULATION_MATCHES = f"""
    WITH sold AS (
        SELECT county_fips_code, year(ordered_on)::int AS year, count(*) AS line_count,
               coalesce({DOLLARS}, 0) AS total_sales
        FROM invoice_lines
        GROUP BY ALL
    ), matched AS (
        SELECT s.*, count(p.id) AS estimate_rows,
               count(DISTINCT p.estimate) + (count(p.id) > count(p.estimate))::int AS distinct_estimates
        FROM sold s
        LEFT JOIN population_estimates p
          ON p.geography_type = 'County' AND p.county_fips_code = s.county_fips_code AND p.estimate_year = s.year
        GROUP BY ALL
    )
    SELECT *,
           CASE WHEN estimate_rows = 0 THEN 'unmatched' WHEN estimate_rows = 1 THEN 'ok'
                WHEN distinct_estimates = 1 THEN 'multiplied' ELSE 'conflicting' END AS finding,
           total_sales * greatest(estimate_rows - 1, 0) AS excess_sales
    FROM matched"""
