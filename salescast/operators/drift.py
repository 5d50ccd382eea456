"""Detect feature drift between a model's training data and its inference inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.numeric import finite

# By convention, a population stability index (PSI) above this indicates major drift.
MAJOR_DRIFT_THRESHOLD = 0.25
# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
_MIN_BIN_SHARE = 1e-4


def feature_drift(
    reference: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compare each feature's distribution in ``current`` with its distribution in ``reference``.

    ``stability_index`` is the PSI over ``bins`` approximate quantile bins of the reference values. It is 0 for equal
    bin shares and null if there are no current values. ``out_of_range`` counts current values outside the reference
    range, where tree models cannot extrapolate. Missing values are ignored. ``reference`` is scanned twice.
    """
    value = F.col("value")
    is_current = F.col("is_asked")
    reference_values = _unpivot_features(reference, features)
    ranges = reference_values.groupBy("feature").agg(
        F.percentile_approx(value, [edge / bins for edge in range(1, bins)]).alias(
            "edges"
        ),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    bin_counts = (
        reference_values.withColumn("is_asked", F.lit(False))
        .unionByName(
            _unpivot_features(current, features).withColumn("is_asked", F.lit(True))
        )
        # Safe to broadcast: only one row per feature.
        .join(F.broadcast(ranges), "feature")
        .groupBy(
            "feature",
            sum(
                (value > F.get("edges", edge)).cast("int") for edge in range(bins - 1)
            ).alias("bin"),
        )
        .agg(
            F.count_if(~is_current).alias("known"),
            F.count_if(is_current).alias("asked"),
            F.count_if(~value.between(F.col("lowest"), F.col("highest"))).alias(
                "out_of_range"
            ),
        )
    )
    bin_psi = (_bin_share("asked") - _bin_share("known")) * F.log(
        _bin_share("asked") / _bin_share("known")
    )
    psi = F.when(F.sum("asked") > 0, F.sum("shift"))
    return (
        bin_counts.withColumn("shift", bin_psi)
        .groupBy("feature")
        .agg(
            F.sum("known").alias("known_values"),
            F.sum("asked").alias("asked_values"),
            F.sum("out_of_range").alias("out_of_range"),
            psi.alias("stability_index"),
            (psi > MAJOR_DRIFT_THRESHOLD).alias("has_drifted"),
        )
    )


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    numeric_df = df.select(
        *(finite(name).cast("double").alias(name) for name in features)
    )
    return numeric_df.unpivot([], list(features), "feature", "value").dropna()


def _bin_share(count_col: str) -> Column:
    """Return a bin's share of its feature's values, floored at ``_MIN_BIN_SHARE``."""
    return F.greatest(
        F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy("feature"))),
        F.lit(_MIN_BIN_SHARE),
    )
