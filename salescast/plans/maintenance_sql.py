"""DuckDB reference queries over the input tables for the maintenance jobs, assuming an empty table store."""

from salescast.plans.extracts_sql import RENAMED_WAREHOUSE_LINES
from salescast.plans.loads_sql import APPENDED_SALES, FINITE_SALES_COLUMNS
from salescast.plans.marts_sql import DOLLARS, combined_marts_sql
from salescast.schemas import SALES_FIELDS

_VALID_LINE_PREDICATE = " AND ".join(
    [f"{field.name} IS NOT NULL" for field in SALES_FIELDS if field.required]
    + [
        f"coalesce(length({field.name}), 0) <= {field.limit}"
        for field in SALES_FIELDS
        if field.limit
    ]
)


def _upsert_sql(target_table: str) -> str:
    return f"""
    WITH incoming AS (
        SELECT DISTINCT {FINITE_SALES_COLUMNS} FROM ({RENAMED_WAREHOUSE_LINES}) WHERE {_VALID_LINE_PREDICATE}
    ), last_stored AS (
        SELECT * FROM {target_table} QUALIFY id = max(id) OVER (PARTITION BY invoice_id)
    )
    SELECT {FINITE_SALES_COLUMNS}, 'kept' AS outcome
    FROM {target_table}
    WHERE invoice_id NOT IN (SELECT invoice_id FROM incoming)
    UNION ALL
    SELECT i.* REPLACE (s.county_fips_code AS county_fips_code), if(s.id IS NULL, 'inserted', 'replaced')
    FROM incoming i LEFT JOIN last_stored s ON s.invoice_id = i.invoice_id"""


MERGED_SALES = _upsert_sql("invoice_lines")

MARTS_AFTER_MAINTENANCE = f"""
    WITH extended AS MATERIALIZED (
        SELECT * FROM invoice_lines
        UNION ALL BY NAME
        SELECT *, (SELECT max(id) FROM invoice_lines) + row_number() OVER (ORDER BY county_fips_code NULLS FIRST) AS id
        FROM ({APPENDED_SALES})
    ), merged AS MATERIALIZED ({_upsert_sql("extended")})
    {combined_marts_sql("merged", "population_estimates")}
    UNION ALL
    SELECT if(date_diff('month', ordered_on, newest) < 24, 'live', 'archive') AS mart, NULL, NULL,
           year(ordered_on)::int AS year, month(ordered_on)::int AS month, NULL, count(*)::double
    FROM (SELECT ordered_on, max(ordered_on) OVER () AS newest FROM merged)
    GROUP BY mart, year, month"""

MONTHS_AFTER_RETENTION = f"""
    SELECT year(ordered_on)::int AS year, month(ordered_on)::int AS month,
           if(date_diff('month', ordered_on, newest) < 24, 'live', 'archive') AS destination,
           count(*) AS row_count, {DOLLARS} AS total_sales
    FROM (SELECT *, max(ordered_on) OVER () AS newest FROM invoice_lines)
    GROUP BY ALL"""

RESTATED_STORE_MONTHS = f"""
    SELECT store_name AS store, im_desc AS product, year(ordered_on)::int AS year, month(ordered_on)::int AS month,
           count(*) FILTER (is_new) AS new_lines,
           {DOLLARS} FILTER (NOT is_new) AS old_total,
           {DOLLARS} AS new_total,
           if(bool_and(is_new), 'inserted', 'updated') AS outcome
    FROM (SELECT *, (created_at >= TIMESTAMP '2026-01-01') IS TRUE AS is_new FROM invoice_lines)
    GROUP BY ALL
    HAVING bool_or(is_new)"""
