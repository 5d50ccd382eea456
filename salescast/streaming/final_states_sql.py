"""DuckDB reference queries over the input tables, giving each stream's expected output after all input is processed."""

from salescast.plans.evaluation_sql import DISTINCT_SCORES, MAE, MAPE, RMSE, SMAPE
from salescast.plans.features_sql import (
    DAILY_SERIES,
    HISTORY_EXPRESSIONS,
    COUNTY_WINDOW,
)
from salescast.plans.loads import SALES_CSV
from salescast.plans.loads_sql import FINITE_SALES_COLUMNS, validated_records_cte
from salescast.plans.marts_sql import combined_marts_sql, finite

MARTS_OF_DISTINCT_LINES = f"""
    WITH sales AS (SELECT DISTINCT {FINITE_SALES_COLUMNS} FROM invoice_lines)
    {combined_marts_sql("sales", "population_estimates")}"""

FILE_LEDGER = f"""{validated_records_cte(SALES_CSV)}
    SELECT file_name,
           CASE WHEN NOT is_valid THEN 'bad_header' WHEN bad > 0 THEN 'bad_records' ELSE 'loaded' END AS outcome,
           record_count, CASE WHEN is_valid THEN coalesce(bad, 0) END AS bad_records,
           coalesce(loaded, 0) AS loaded_rows, coalesce(dollars, 0) AS loaded_dollars
    FROM headers
    LEFT JOIN (SELECT file_name, count(*) AS bad FROM records WHERE is_bad GROUP BY ALL) USING (file_name)
    LEFT JOIN (
        SELECT file_name, count(*) AS loaded, sum(sales_dollars) AS dollars
        FROM (SELECT DISTINCT * FROM accepted)
        GROUP BY ALL
    ) USING (file_name)"""

DAILY_FEATURES = f"SELECT county, ds, y, transactions, {HISTORY_EXPRESSIONS} FROM ({DAILY_SERIES}) {COUNTY_WINDOW}"

SCORING_METRICS = f"""
    SELECT scoring_id, count(*) AS score_count, count(y - yhat) AS pair_count,
           {RMSE} AS rmse, {MAE} AS mae, {MAPE} AS mape, {SMAPE} AS smape
    FROM ({DISTINCT_SCORES})
    LEFT JOIN (SELECT id AS line_id, {finite("sales_dollars")} AS y FROM invoice_lines) USING (line_id)
    GROUP BY scoring_id"""
