"""DuckDB SQL equivalents of the warehouse jobs, computed from the input tables."""

from salescast.plans import loads_sql
from salescast.plans.marts_sql import COMBINED_MARTS, combined_marts_sql

MARTS_AFTER_FIRST_BOOT = f"""
    WITH sales AS ({loads_sql.BULK_LOADED_SALES}), population AS ({loads_sql.BULK_LOADED_POPULATION})
    {combined_marts_sql("sales", "population")}"""

MARTS_AFTER_REFRESH = f"""
    WITH sales AS ({loads_sql.RELOADED_SALES}), population AS ({loads_sql.RELOADED_POPULATION})
    {combined_marts_sql("sales", "population")}"""

MART_CONTENTS = f"""
    SELECT mart, count(year) AS row_count, count(year) - count(amount) AS null_amounts,
           sum(amount) AS amount_sum, min(year) AS first_year, max(year) AS last_year
    FROM (VALUES ('county_sales'), ('store_sales'), ('county_prices')) names(mart)
    LEFT JOIN ({COMBINED_MARTS}) USING (mart)
    GROUP BY mart"""

SOURCE_CHANGES = """
    SELECT file_name, polled_at,
           CASE WHEN lag(polled_at) OVER polls IS NULL THEN 'new' ELSE 'modified' END AS change_kind,
           modified_at, size_bytes,
           (epoch_us(polled_at) - epoch_us(modified_at)) / 1e6 AS age_seconds,
           age_seconds <= 60 AS is_recent
    FROM (SELECT DISTINCT * FROM source_polls WHERE modified_at IS NOT NULL)
    WINDOW polls AS (PARTITION BY file_name ORDER BY polled_at)
    QUALIFY modified_at IS DISTINCT FROM lag(modified_at) OVER polls
         OR size_bytes IS DISTINCT FROM lag(size_bytes) OVER polls"""
