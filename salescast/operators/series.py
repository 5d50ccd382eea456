"""Daily sales series and the features that forecasts are made from.

``daily_series`` is the only step that sees invoice lines, and it reduces them before the shuffle. From
there on a county has at most one row per day, however much it sells, so per-county windows cannot skew.
Lags, rolling frames and the horizon count rows; apply ``fill_gaps`` first to make them count days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salescast.functions.dates import (
    CALENDAR_FEATURES,
    TRAINING_PERIOD,
    DateRange,
    calendar_features,
)
from salescast.functions.numeric import (
    finite_sum_or_zero,
    relative_change,
    round_sum,
    round_to_cents,
)
from salescast.runtime import materialize

HORIZON = 30
LAGS = (1, 7, 14, 30)
ROLLING_SIZES = (7, 14, 30)

HISTORY_FEATURES = (
    *(f"y_lag_{lag}" for lag in LAGS),
    *(
        f"y_rolling_{statistic}_{size}"
        for size in ROLLING_SIZES
        for statistic in ("mean", "std")
    ),
)
FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES)


def county_window() -> WindowSpec:
    return Window.partitionBy("county").orderBy("ds")


def aggregate_daily_sales(
    sales: DataFrame,
    period: DateRange | None = TRAINING_PERIOD,
    key: str = "county_name",
) -> DataFrame:
    """Dollars (``y``), bottles, litres and transactions per day (``ds``) and ``county``.

    ``key`` is the column that identifies the county. Lines without a county or date are left out, and days
    without lines get no row. Without a ``period``, all dates count. ``sales`` may be a stream.
    """
    dated = period.contains("ordered_on") if period else F.isnotnull("ordered_on")
    return (
        sales.filter(dated & F.isnotnull(key))
        .groupBy(F.col("ordered_on").alias("ds"), F.col(key).alias("county"))
        .agg(
            round_sum(finite_sum_or_zero("sales_dollars")).alias("y"),
            round_sum(finite_sum_or_zero("sales_bottles")).alias("bottles"),
            round_sum(finite_sum_or_zero("sales_liters")).alias("liters"),
            F.count("invoice_id").alias("transactions"),
        )
    )


def aggregate_daily_dollars(
    sales: DataFrame,
    period: DateRange | None = TRAINING_PERIOD,
    key: str = "county_name",
) -> DataFrame:
    """``daily_series`` reduced to ``county``, ``ds`` and ``y``."""
    return aggregate_daily_sales(sales, period, key).select("county", "ds", "y")


def with_history_features(
    daily: DataFrame, lags: Sequence[int] = LAGS, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Add lags of ``y``, and its mean and sample deviation over the last rows including the current one."""
    timeline = county_window()
    history = {f"y_lag_{lag}": F.lag("y", lag).over(timeline) for lag in lags}
    for size in sizes:
        recent = timeline.rowsBetween(1 - size, Window.currentRow)
        history[f"y_rolling_mean_{size}"] = F.avg("y").over(recent)
        history[f"y_rolling_std_{size}"] = F.stddev_samp("y").over(recent)
    return daily.withColumns(history)


def with_label(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add ``target_y``, the county's ``y`` ``horizon`` rows later, and ``target_ds``, the day of that row."""
    timeline = county_window()
    return daily.withColumns(
        {
            "target_ds": F.lead("ds", horizon).over(timeline),
            "target_y": F.lead("y", horizon).over(timeline),
        }
    )


def build_feature_rows(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The rows that have enough history for all ``FEATURES``. The newest of them have no label yet."""
    # Rows are counted by their dates, so a caller that needs no amount reads none.
    dated = daily.withColumns(
        calendar_features("ds")
        | {"oldest_ds": F.lag("ds", max(LAGS)).over(county_window())}
    )
    return (
        with_label(with_history_features(dated), horizon)
        .filter(F.isnotnull("oldest_ds"))
        .drop("oldest_ds")
    )


def build_supervised_rows(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The rows that a model can learn from: those with all ``FEATURES`` and a label.

    With a horizon of 0 the label is the day's own ``y``, which the rolling features contain.
    """
    return build_feature_rows(daily, horizon).filter(F.isnotnull("target_ds"))


def fill_gaps(daily: DataFrame) -> DataFrame:
    """``county``, ``ds`` and ``y`` for each day from a county's first sale to its last. Added days have 0."""
    last_covered = F.coalesce(F.date_sub(F.lead("ds").over(county_window()), 1), "ds")
    days = daily.withColumn("days", F.sequence("ds", last_covered)).withColumn(
        "day", F.explode("days")
    )
    is_filled = F.col("day") > F.col("ds")
    return days.select(
        "county",
        F.col("day").alias("ds"),
        F.when(is_filled, 0.0).otherwise(F.col("y")).alias("y"),
        is_filled.alias("is_filled"),
    )


def with_growth(daily: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add the relative change of ``y`` against earlier rows. ``y`` is first taken to whole cents."""
    timeline = county_window()
    growth = {
        f"growth_{lag}": relative_change(F.col("y"), F.lag("y", lag).over(timeline))
        for lag in lags
    }
    return daily.withColumn("y", round_to_cents(F.col("y"))).withColumns(growth)


def with_holidays(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the quarter, the weekday, a holiday flag and the number of holidays on each day."""
    holidays = calendar.groupBy(F.col("holiday_date").alias("ds")).agg(
        F.count_distinct("holiday_name").cast("int").alias("holiday_count")
    )
    return daily.join(holidays, "ds", "left").select(
        *daily.columns,
        F.quarter("ds").alias("quarter"),
        F.weekday("ds").alias("dayofweek"),
        F.isnotnull("holiday_count").cast("int").alias("is_holiday"),
        F.coalesce("holiday_count", F.lit(0)).alias("holiday_count"),
    )


def decompose_weekly(daily: DataFrame) -> DataFrame:
    """Split the gap-filled series into ``trend + seasonal + residual`` by the classical method.

    The trend is a centred seven-day mean. A county has a season only if its trend covers every weekday.
    """
    week = county_window().rowsBetween(-3, 3)
    county = Window.partitionBy("county")
    weekday = F.weekday("ds")
    detrended = F.col("y") - F.col("trend")
    by_weekday = [
        F.avg(F.when(weekday == day, detrended)).over(county) for day in range(7)
    ]
    level = (
        F.aggregate("by_weekday", F.lit(0.0), lambda total, value: total + value) / 7
    )
    return (
        fill_gaps(daily)
        .withColumn(
            "trend", F.when(F.count("y").over(week) == 7, F.avg("y").over(week))
        )
        .withColumn("by_weekday", F.array(*by_weekday))
        .withColumn("seasonal", F.get("by_weekday", weekday) - level)
        .select(
            "county",
            "ds",
            "y",
            "trend",
            "seasonal",
            (detrended - F.col("seasonal")).alias("residual"),
        )
    )


def join_as_of(
    rows: DataFrame, day: str, daily: DataFrame, last_day: date
) -> DataFrame:
    """Give each row its county's latest ``daily`` row on or before ``day``, with that date as ``history_ds``.

    Each series row is repeated for the days on which it is the latest, up to the series' ``last_day``.
    That makes this an equality join with one match at most, where a range join would pair every row with
    its county's whole past.
    """
    latest_until = F.coalesce(
        F.date_sub(F.lead("ds").over(county_window()), 1), F.lit(last_day)
    )
    by_day = (
        daily.withColumn("as_of", F.sequence("ds", latest_until))
        .withColumn("as_of", F.explode("as_of"))
        .withColumnRenamed("ds", "history_ds")
    )
    asking = rows.withColumn(
        "as_of", F.when(F.col(day) > last_day, last_day).otherwise(F.col(day))
    )
    return asking.join(materialize(by_day), ["county", "as_of"], "left").drop("as_of")
