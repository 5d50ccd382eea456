"""DuckDB SQL for the evaluation reports, run against the input tables."""

from salescast.plans.features_sql import exact_sum_sql
from salescast.plans.marts_sql import finite

# Metric aggregates over actual (``y``) and predicted (``yhat``) values.
RMSE = "sqrt(avg((y - yhat) ** 2))"
MAE = "avg(abs(y - yhat))"
MAPE = "100 * avg(abs(y - yhat) / abs(y)) FILTER (abs(y) > 0.01)"
SMAPE = "100 * avg(2 * abs(y - yhat) / nullif(abs(y) + abs(yhat), 0))"
_R2 = """CASE WHEN count(*) < 2 THEN NULL
              WHEN count(DISTINCT y) = 1 THEN bool_and(y = yhat)::double
              ELSE 1 - sum((y - yhat) ** 2) / (var_pop(y) * count(*)) END"""

FORECAST_PAIRS = f"""
    SELECT run_id, county, ds, split, yhat, y, y - yhat AS residual
    FROM forecast_log
    JOIN (SELECT county, date AS ds, {exact_sum_sql("sale_dollars")} AS y FROM warehouse_lines GROUP BY ALL)
        USING (county, ds)
    WHERE isfinite(yhat)"""

_METRICS_BY_SPLIT = f"""
    SELECT run_id, split, count(*) AS pairs, {RMSE} AS rmse, {MAE} AS mae, {_R2} AS r2, {MAPE} AS mape, {SMAPE} AS smape
    FROM ({FORECAST_PAIRS})
    WHERE split IN ('train', 'validation')
    GROUP BY run_id, split"""

RUN_METRICS = f"""
    SELECT run_id, experiment, model_type, split || '_' || unnest(['rmse', 'mae', 'r2', 'mape', 'smape']) AS metric,
           unnest([rmse, mae, r2, mape, smape]) AS metric_value
    FROM ({_METRICS_BY_SPLIT}) JOIN model_runs USING (run_id)"""

OVERFITTING = f"""
    WITH metrics AS ({_METRICS_BY_SPLIT})
    SELECT run_id, coalesce(t.pairs, 0) AS train_pairs, coalesce(v.pairs, 0) AS validation_pairs,
           t.r2 AS train_r2, v.r2 AS validation_r2, t.r2 - v.r2 AS overfitting_score, t.r2 - v.r2 > 0.1 AS is_overfit
    FROM (FROM metrics WHERE split = 'train') t
    FULL JOIN (FROM metrics WHERE split = 'validation') v USING (run_id)"""

POOLED_METRICS = f"""
    SELECT run_id, county, count(*) AS pair_count, {RMSE} AS rmse, {MAE} AS mae, {MAPE} AS mape, {SMAPE} AS smape
    FROM ({FORECAST_PAIRS})
    WHERE split = 'validation'
    GROUP BY run_id, ROLLUP (county)"""

BEST_RUNS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id DESC) AS age
        FROM ({_METRICS_BY_SPLIT}) JOIN model_runs USING (run_id)
        WHERE split = 'validation' AND training_status = 'completed'
    )
    SELECT experiment, count(*) AS candidates,
           first(run_id ORDER BY round(rmse, 4), age) AS best_run_id,
           first(model_type ORDER BY round(rmse, 4), age) AS best_model_type,
           first(rmse ORDER BY round(rmse, 4), age) AS best_rmse,
           first(run_id ORDER BY age) AS latest_run_id,
           first(rmse ORDER BY age) AS latest_rmse
    FROM ranked
    GROUP BY experiment"""

MODEL_VERSIONS = f"""
    WITH improving AS (
        SELECT *
        FROM ({_METRICS_BY_SPLIT}) JOIN model_runs USING (run_id)
        WHERE split = 'validation' AND training_status = 'completed'
        WINDOW earlier AS (
            PARTITION BY experiment ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
        QUALIFY (round(rmse, 4) >= min(round(rmse, 4)) OVER earlier) IS NOT TRUE
    )
    SELECT experiment, (row_number() OVER history)::int AS version,
           if(lead(run_id) OVER history IS NULL, 'staging', 'archived') AS stage, run_id, model_type, started_at,
           lead(started_at) OVER history AS superseded_at, rmse AS validation_rmse,
           lag(rmse) OVER history - rmse AS improvement
    FROM improving
    WINDOW history AS (PARTITION BY experiment ORDER BY started_at, run_id)"""

DISTINCT_SCORES = f"""
    SELECT DISTINCT scoring_id, line_id, {finite("predicted_sales_dollars")} AS yhat, prediction_time
    FROM line_scores"""

SCORED_LINES = f"""
    SELECT scoring_id, line_id, invoice_id, ordered_on, store_no, store_name, category_name, vendor_name, im_desc,
           pack, {finite("bottle_volume_ml")} AS bottle_volume_ml,
           {finite("sales_dollars")} AS actual_sales_dollars, yhat AS predicted_sales_dollars,
           abs(actual_sales_dollars - yhat) AS absolute_error,
           100 * absolute_error / nullif(abs(actual_sales_dollars), 0) AS percentage_error, prediction_time
    FROM ({DISTINCT_SCORES}) JOIN invoice_lines ON id = line_id"""
