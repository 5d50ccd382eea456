"""A model that predicts an invoice line's sales dollars from its date, store and product.

Sales are price times quantity, so product and store effects are additive on a log scale. Ridge regression
learns one coefficient per categorical value. Feature hashing keeps the model size independent of the
number of stores and products, and handles unseen values.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.transforms import log_target, inverse_log_target
from salescast.runtime import materialize

_DATE_PARTS_SQL = (
    "SELECT *, month(ordered_on) AS month, weekday(ordered_on) AS weekday FROM __THIS__"
)
_CATEGORICAL_COLUMNS = [
    "month",
    "weekday",
    "store_no",
    "category_name",
    "vendor_name",
    "im_desc",
    "pack",
    "bottle_volume_ml",
]


@dataclass(frozen=True)
class LineValue:
    """Model settings. ``prior_lines`` is the line count at which regularization halves a categorical value's effect.

    The solver stops once the objective changes by less than ``tolerance``; a run records if it hit ``max_steps`` first.
    """

    kind: ClassVar[str] = "line_value"
    slots: int = 2**16
    prior_lines: float = 2.0
    tolerance: float = 1e-5
    max_steps: int = 1000


def fit(settings: LineValue, training_lines: DataFrame) -> PipelineModel | None:
    """Fit the model, or return None for empty input. Product returns use absolute values, as no feature predicts sign.

    For least squares, lines with identical features are equivalent to one row with their mean label, weighted
    by their count. Lines are therefore pre-aggregated once, and the solver iterates only over these groups.
    """
    date_parts = SQLTransformer(statement=_DATE_PARTS_SQL)
    aggregated_lines = materialize(
        date_parts.transform(training_lines)
        .groupBy(_CATEGORICAL_COLUMNS)
        .agg(
            F.avg(log_target(F.abs("actual_sales_dollars"))).alias("label"),
            F.count("*").alias("lines"),
        )
    )
    line_count = aggregated_lines.agg(F.sum("lines")).first()[0]
    if not line_count:
        return None
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        categoricalCols=_CATEGORICAL_COLUMNS,
        outputCol="features",
        numFeatures=settings.slots,
    )
    ridge = LinearRegression(
        weightCol="lines",
        regParam=settings.prior_lines / line_count,
        standardization=False,
        tol=settings.tolerance,
        maxIter=settings.max_steps,
    )
    return PipelineModel(
        [date_parts, hasher, ridge.fit(hasher.transform(aggregated_lines))]
    )


def predict(lines: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_sales_dollars``, which is null without a model."""
    if model is None:
        return lines.withColumn("predicted_sales_dollars", F.lit(None).cast("double"))
    predicted_dollars = inverse_log_target(F.col("prediction"))
    return model.transform(lines).select(
        *lines.columns, predicted_dollars.alias("predicted_sales_dollars")
    )
