"""Streaming updates of the daily county time series and its lag and rolling features.

The streaming state holds one running total per county and day in the period. It does not grow with the number
of lines, so no watermark is needed and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.operators import series
from salescast.operators.conform import as_sales_columns
from salescast.operators.series import HISTORY_FEATURES, LAGS, ROLLING_SIZES
from salescast.runtime import materialize
from salescast.schemas import WAREHOUSE_FIELDS
from salescast.sources.inputs import stream_input
from salescast.sources.store import Table, TableStore, Transaction
from salescast.streaming.sink import run_into_store
from salescast.tables import month_of

DAILY_FEATURES = Table(
    "daily_features",
    "county string, ds date, y double, transactions bigint, "
    + ", ".join(f"{name} double" for name in HISTORY_FEATURES),
    period=month_of("ds"),
    sorted_by=("county", "ds"),
)


def restate_days(changes: Transaction, changed_days: DataFrame) -> None:
    """Upsert daily totals into the feature table and recompute features. Only affected months are rewritten."""
    join_keys = ["county", "ds"]
    unchanged_days = (
        changes.read(DAILY_FEATURES)
        .select(changed_days.columns)
        .join(changed_days, join_keys, "left_anti")
    )
    daily_totals = unchanged_days.unionByName(
        changed_days.withColumn("has_changed", F.lit(True)), allowMissingColumns=True
    )

    lookback_window = series.county_window().rowsBetween(
        -max(*LAGS, *ROLLING_SIZES), Window.currentRow
    )
    features = materialize(
        series.with_history_features(daily_totals).withColumn(
            "is_affected", F.max("has_changed").over(lookback_window)
        )
    )
    affected_months = DAILY_FEATURES.periods_of(features.filter("is_affected"))
    changes.replace_periods(
        DAILY_FEATURES,
        affected_months,
        features.filter(F.expr(DAILY_FEATURES.period).isin(affected_months)),
    )


def stream_daily_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """Process the warehouse lines that have arrived since the last run and return the feature table."""
    store = TableStore(spark, store_dir)
    store.create(DAILY_FEATURES)
    lines = as_sales_columns(
        stream_input(spark, data_dir, "warehouse_lines", WAREHOUSE_FIELDS)
    )
    daily_totals = series.aggregate_daily_sales(lines, period).select(
        "county", "ds", "y", "transactions"
    )
    run_into_store(
        daily_totals,
        store,
        DAILY_FEATURES.name,
        restate_days,
        interval,
        output_mode="update",
    )
    return store.read(DAILY_FEATURES)
