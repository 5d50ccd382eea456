"""Time-based splits, so that no model is evaluated on dates earlier than its training data.

These functions scan their input more than once. Pass a stored or materialized DataFrame.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.metrics import error_metrics
from salescast.functions.numeric import round_sum

TRAIN, VALIDATION = "train", "validation"
TRAIN_FRACTION = 0.8


def find_cutoff(
    df: DataFrame, date_col: str = "ds", train_share: float = TRAIN_FRACTION
) -> date | None:
    """Return the last training date: the exact, interpolated quantile of ``date_col``, or None for empty input.

    The aggregation keeps one counter per distinct date, so its state stays small regardless of row count.
    """
    quantile = round_sum(F.percentile(F.unix_date(date_col), train_share))
    return df.agg(F.date_from_unix_date(F.floor(quantile).cast("int"))).first()[0]


def with_split(df: DataFrame, cutoff: date | None, date_col: str = "ds") -> DataFrame:
    """Add ``split``: ``train`` up to and including the cutoff, ``validation`` after it."""
    return df.withColumn(
        "split", F.when(_is_after_cutoff(date_col, cutoff), VALIDATION).otherwise(TRAIN)
    )


def split_by_time(
    df: DataFrame, date_col: str = "ds", train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Apply ``with_split`` using a cutoff computed from ``df`` and shared by all counties."""
    return with_split(df, find_cutoff(df, date_col, train_share), date_col)


def with_leak_free_split(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Like ``with_split``, but training rows whose label is dated after the cutoff become ``gap``."""
    split = (
        F.when(_is_after_cutoff("ds", cutoff), VALIDATION)
        .when(_is_after_cutoff("target_ds", cutoff), "gap")
        .otherwise(TRAIN)
    )
    return df.withColumn("split", split)


def only(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def approximate_split(
    df: DataFrame, train_share: float = TRAIN_FRACTION, accuracy: int = 10_000
) -> DataFrame:
    """Return a cutoff from a quantile sketch (rank error ``1 / accuracy``) and the exact resulting split sizes."""
    approx_quantile = F.percentile_approx("ds", train_share, accuracy)
    cutoff = df.agg(approx_quantile).first()[0]
    return df.agg(
        F.count("*").alias("usable_rows"),
        F.lit(cutoff).cast("date").alias("cutoff_date"),
        F.count_if(~_is_after_cutoff("ds", cutoff)).alias("train_rows"),
        F.count_if(_is_after_cutoff("ds", cutoff)).alias("validation_rows"),
    ).filter(F.col("usable_rows") > 0)


def summarize_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the size, date range and label statistics of each group of supervised rows."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("county").alias("counties"),
        F.min("ds").alias("first_date"),
        F.max("ds").alias("last_date"),
        F.avg("target_y").alias("target_mean"),
        F.stddev_samp("target_y").alias("target_std"),
    )


def build_validation_grid(df: DataFrame) -> DataFrame:
    """Return the validation dates of counties with training rows, and the days since each county's last training date."""
    county_partition = Window.partitionBy("county")
    train_date = F.when(F.col("split") == TRAIN, F.col("ds"))
    df_with_stats = df.withColumns(
        {
            "train_rows": F.count(train_date).over(county_partition),
            "days_ahead": F.datediff("ds", F.max(train_date).over(county_partition)),
        }
    )
    return (
        only(df_with_stats, VALIDATION)
        .filter("train_rows > 0")
        .select("county", "ds", "train_rows", "days_ahead")
    )


def with_time_blocks(df: DataFrame, folds: int) -> DataFrame:
    """Add ``block``, from 0 to ``folds``, which divides the distinct dates into contiguous, evenly sized ranges.

    Cross-validation fold ``k`` is tested on block ``k`` and trained on the blocks before it.
    """
    # Collects at most one value per calendar day of the training period.
    days = sorted(row.ds for row in df.select("ds").distinct().collect())
    block_starts: dict[int, date] = {}
    for index, day in enumerate(days):
        block_starts.setdefault((folds + 1) * index // len(days), day)

    block = F.lit(0)
    for block_index, start_date in block_starts.items():
        block = F.when(F.col("ds") >= start_date, block_index).otherwise(block)
    return df.withColumn("block", block)


def build_expanding_folds(df: DataFrame, folds: int) -> DataFrame:
    """Repeat each row for every ``fold`` that uses its ``block``, with ``split`` set to ``train`` or ``test``."""
    fold_ids = F.sequence(F.greatest("block", F.lit(1)), F.lit(folds))
    split = F.when(F.col("fold") == F.col("block"), "test").otherwise(TRAIN)
    return df.withColumn("fold", F.explode(fold_ids)).withColumn("split", split)


def with_county_statistics(df: DataFrame) -> DataFrame:
    """Add summary statistics of each county's ``y``, computed from its training rows only."""
    county_partition = Window.partitionBy("county")
    train_y = F.when(F.col("split") == TRAIN, F.col("y"))
    statistics = {
        "rows": F.count,
        "mean": F.avg,
        "std": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    return df.withColumns(
        {
            f"county_{name}": agg_fn(train_y).over(county_partition)
            for name, agg_fn in statistics.items()
        }
    )


def evaluate_mean_baseline(df: DataFrame) -> DataFrame:
    """Return each split's ``row_count`` and the ``baseline_rmse`` of always predicting the mean training label."""
    training_mean = only(df, TRAIN).agg(F.avg("target_y")).scalar()
    return (
        df.withColumn("training_mean", training_mean)
        .groupBy("split")
        .agg(
            F.count("*").alias("row_count"),
            *error_metrics("target_y", "training_mean", ["rmse"]),
        )
        .withColumnRenamed("rmse", "baseline_rmse")
    )


def _is_after_cutoff(date_col: str, cutoff: date | None) -> Column:
    return F.col(date_col) > F.lit(cutoff).cast("date")
