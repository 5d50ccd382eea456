"""DuckDB SQL for the extracts, run against the input tables."""

from salescast.plans.loads_sql import FINITE_SALES_COLUMNS
from salescast.plans.marts_sql import finite

RENAMED_WAREHOUSE_LINES = f"""
    SELECT invoice_and_item_number AS invoice_id, date AS ordered_on, store_number AS store_no, store_name,
           address AS store_address, city AS store_city, zip_code AS store_zip_code,
           NULL::varchar AS county_fips_code, county AS county_name, category AS category_code, category_name,
           vendor_number, vendor_name, item_number AS item_no, item_description AS im_desc, pack,
           {finite("bottle_volume_ml")} AS bottle_volume_ml,
           {finite("bottles_sold")} AS sales_bottles,
           {finite("sale_dollars")} AS sales_dollars,
           {finite("volume_sold_liters")} AS sales_liters,
           {finite("volume_sold_gallons")} AS sales_gallons,
           store_location, county_number,
           {finite("state_bottle_cost")} AS state_bottle_cost,
           {finite("state_bottle_retail")} AS state_bottle_retail
    FROM warehouse_lines"""

WAREHOUSE_EXTRACT = f"{RENAMED_WAREHOUSE_LINES} WHERE year(date) IN (2024, 2025)"

NUMBERED_TRAINING_LINES = f"""
    SELECT row_number() OVER (ORDER BY ordered_on, id) AS row_no, id, {FINITE_SALES_COLUMNS}, created_at
    FROM invoice_lines
    WHERE year(ordered_on) IN (2024, 2025)"""

SCORING_SAMPLE = f"""
    SELECT row_number() OVER (ORDER BY md5(invoice_id), id)::int AS sample_no,
           id, invoice_id, ordered_on, store_no, store_name, category_name, vendor_name, im_desc, pack,
           {finite("bottle_volume_ml")} AS bottle_volume_ml, {finite("sales_dollars")} AS sales_dollars
    FROM invoice_lines
    QUALIFY sample_no <= 10"""
