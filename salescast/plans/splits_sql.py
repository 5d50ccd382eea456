"""DuckDB SQL equivalents of the time-based splits, defined over the input tables."""

from salescast.plans.features_sql import WITH_SPLIT_ROWS

_SUMMARY_AGGREGATES = """count(*) AS row_count, count(DISTINCT county) AS counties,
           min(ds) AS first_date, max(ds) AS last_date, avg(target_y) AS target_mean"""

VALIDATION_ROWS = f"""{WITH_SPLIT_ROWS}
    SELECT * EXCLUDE (target_ds, cutoff_date, split) FROM split_rows WHERE split = 'validation'"""

SPLIT_SUMMARY = f"""{WITH_SPLIT_ROWS}
    SELECT split, cutoff_date, {_SUMMARY_AGGREGATES}, stddev_samp(target_y) AS target_std
    FROM split_rows
    GROUP BY ALL"""

LEAK_FREE_SPLIT = f"""{WITH_SPLIT_ROWS}
    SELECT county, ds, target_ds, target_y, if(split = 'train' AND target_ds > cutoff_date, 'gap', split) AS split
    FROM split_rows"""

VALIDATION_GRID = f"""{WITH_SPLIT_ROWS}
    SELECT county, ds, train_rows, (ds - last_known)::int AS days_ahead
    FROM split_rows
    JOIN (
        SELECT county, count(*) AS train_rows, max(ds) AS last_known FROM split_rows WHERE split = 'train' GROUP BY ALL
    ) USING (county)
    WHERE split = 'validation'"""

EXPANDING_FOLDS = f"""{WITH_SPLIT_ROWS}, blocked AS (
        SELECT *, 6 * (dense_rank() OVER (ORDER BY ds) - 1) // count(DISTINCT ds) OVER () AS block FROM usable
    )
    SELECT fold::int AS fold, if(block = fold, 'test', 'train') AS split, {_SUMMARY_AGGREGATES}
    FROM blocked JOIN range(1, 6) folds(fold) ON block <= fold
    GROUP BY ALL"""
