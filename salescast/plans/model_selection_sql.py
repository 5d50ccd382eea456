"""DuckDB SQL equivalents of the model selection jobs that need no trained model, defined over the input tables."""

from salescast.operators.series import FEATURES
from salescast.plans.evaluation_sql import MAE, MAPE, RMSE
from salescast.plans.features_sql import DESIGN_MATRIX, WITH_SPLIT_ROWS

NAIVE_METRICS = f"""{WITH_SPLIT_ROWS}
    SELECT baseline, split, count(*) AS row_count, {RMSE} AS rmse, {MAE} AS mae, {MAPE} AS mape
    FROM (
        SELECT split, target_y AS y, unnest(['last_value', 'mean_7', 'mean_30']) AS baseline,
               unnest([r.y, y_rolling_mean_7, y_rolling_mean_30]) AS yhat
        FROM split_rows r
    )
    GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
    SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature)::int AS feature_rank
    FROM (
        SELECT feature,
               CASE WHEN count(DISTINCT feature_value) > 1 AND count(DISTINCT target_y) > 1
                    THEN corr(feature_value, target_y) END AS correlation
        FROM (SELECT unnest({list(FEATURES)}) AS feature)
        LEFT JOIN (FROM ({DESIGN_MATRIX}) WHERE split = 'train') USING (feature)
        GROUP BY feature
    )"""
