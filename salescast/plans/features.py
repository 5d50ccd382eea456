"""Feature tables for the forecasting models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.functions.numeric import finite
from salescast.functions.transforms import (
    exceeds,
    interaction,
    log_target,
    inverse_log_target,
    square,
)
from salescast.operators import encoding, series
from salescast.operators.population import with_population
from salescast.operators.profiling import profile_table
from salescast.operators.series import FEATURES, HORIZON
from salescast.operators.splits import (
    TRAIN,
    only,
    split_by_time,
    with_county_statistics,
)
from salescast.runtime import map_concurrently, materialize
from salescast.sources.inputs import (
    read_input,
    read_invoice_lines,
    read_population,
    read_warehouse_lines,
)
from salescast.sources.store import Table, TableStore, WriteResult

log = logging.getLogger(__name__)

MODEL_SLOTS = Table("model_slots")

# Thresholds above which an invoice line is flagged as unusually large.
HIGH_VOLUME_LITERS = 30
MANY_BOTTLES = 50


def materialize_training_rows(sales: DataFrame, *columns: str) -> DataFrame:
    """Materialize the given ``columns`` of the supervised rows, so ``sales`` is scanned once with column pruning."""
    return materialize(
        series.build_supervised_rows(series.aggregate_daily_sales(sales)).select(
            *columns
        )
    )


def daily_county_series(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Aggregate daily dollars, bottles, liters and transactions per county as the base series for all forecasts."""
    return series.aggregate_daily_sales(read_warehouse_lines(spark, data_dir), period)


def supervised_frame(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = TRAINING_PERIOD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build the training table: the daily series with its 21 features and the label ``horizon`` rows ahead."""
    daily = materialize(daily_county_series(spark, data_dir, period))
    summary = profile_table(daily, "ds", "county").first()
    log.info(
        "The daily series has %d rows for %d counties, from %s to %s",
        summary.row_count,
        summary.counties,
        summary.first_date,
        summary.last_date,
    )
    return series.build_supervised_rows(daily, horizon).drop("target_ds")


def supervised_frame_same_day(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Build the training table from the stored sales, using same-day dollars (``y``) as the label."""
    daily = series.aggregate_daily_sales(read_invoice_lines(spark, data_dir), period)
    return series.build_feature_rows(daily, horizon=0).drop("target_ds", "target_y")


def calendar_day_features(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = TRAINING_PERIOD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute lags, rolling statistics and the label over calendar days, zero-filling days without sales."""
    gap_filled = series.fill_gaps(
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir), period)
    )
    return series.with_label(series.with_history_features(gap_filled), horizon).drop(
        "target_ds"
    )


def holiday_features(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Return the daily series with quarter, day-of-week and holiday features."""
    daily = series.aggregate_daily_dollars(
        read_warehouse_lines(spark, data_dir), period
    )
    return series.with_holidays(daily, read_input(spark, data_dir, "holiday_calendar"))


def growth_rates(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Compute growth rates of daily county sales at lags of 1, 7, 14 and 30 rows."""
    return series.with_growth(
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir), period)
    )


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Decompose each county's daily sales into trend, weekly seasonality and residual."""
    return series.decompose_weekly(
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir), period)
    )


def geographic_features(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Return daily sales by county FIPS code with population, population growth and sales per 1,000 residents."""
    daily = series.aggregate_daily_dollars(
        read_invoice_lines(spark, data_dir), period, key="county_fips_code"
    )
    return with_population(
        daily.withColumnRenamed("county", "county_fips_code"),
        read_population(spark, data_dir),
    )


def county_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation rows with per-county sales statistics computed on the training split."""
    rows = split_by_time(
        materialize_training_rows(
            read_warehouse_lines(spark, data_dir), "county", "ds", "y"
        )
    )
    return with_county_statistics(rows.select("county", "ds", "split", "y"))


def design_matrix(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the design matrix in coordinate (COO) format and save the slot mapping for later scoring."""
    rows = split_by_time(
        materialize_training_rows(
            read_warehouse_lines(spark, data_dir), "county", "ds", *FEATURES, "target_y"
        )
    )
    slots = TableStore(spark, store_dir).replace(
        MODEL_SLOTS, encoding.fit_model_slots(only(rows, TRAIN), FEATURES)
    )
    matrix_entries = encoding.to_coordinate_format(rows, FEATURES, slots)
    return matrix_entries.select(
        "county", "ds", "split", "slot", "feature", "feature_value", "target_y"
    )


def product_one_hot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """One-hot encode each invoice line's product and county as an active index (slot) and vector size (width).

    The vocabularies are fitted on the training split only and saved for later scoring.
    """
    categorical_columns = {"product": F.col("im_desc"), "county": F.col("county_name")}
    lines = split_by_time(
        read_invoice_lines(spark, data_dir).filter(period.contains("ordered_on")),
        "ordered_on",
    )
    with TableStore(spark, store_dir).transaction() as txn:

        def fit_and_save_vocabulary(name: str) -> WriteResult:
            vocabulary = encoding.fit_vocabulary(
                only(lines, TRAIN), categorical_columns[name]
            )
            return txn.replace(Table(f"{name}_vocabulary"), vocabulary)

        vocabularies = map_concurrently(
            spark, fit_and_save_vocabulary, categorical_columns
        )

    for (name, column), vocabulary in zip(
        categorical_columns.items(), vocabularies, strict=True
    ):
        lines = encoding.with_slot(lines, column, vocabulary.rows, f"{name}_slot")
        lines = lines.withColumn(f"{name}_width", F.lit(vocabulary.count))
    return lines.select(
        "id", "split", "product_slot", "product_width", "county_slot", "county_width"
    )


def line_derived_features(
    spark: SparkSession, data_dir: str, category: str = "PLAIN VODKA"
) -> DataFrame:
    """Compute interaction, squared and threshold features and a log-transformed target for each invoice line."""
    liters = finite("sales_liters")
    bottles = finite("sales_bottles")
    log_dollars = log_target(finite("sales_dollars"))
    return read_invoice_lines(spark, data_dir).select(
        "id",
        interaction(liters, F.col("category_name"), category).alias(
            "liters_in_category"
        ),
        interaction(bottles, F.col("category_name"), category).alias(
            "bottles_in_category"
        ),
        square(liters).alias("liters_squared"),
        square(bottles).alias("bottles_squared"),
        exceeds(liters, HIGH_VOLUME_LITERS).alias("is_high_volume"),
        exceeds(bottles, MANY_BOTTLES).alias("is_many_bottles"),
        log_dollars.alias("log_dollars"),
        inverse_log_target(log_dollars).alias("restored_dollars"),
    )
