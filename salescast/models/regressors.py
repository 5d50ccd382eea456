"""Global MLlib regressors for all counties, trained on the features (21 by default) and the one-hot encoded county."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.models import sparse_trees
from salescast.models.sparse_trees import BoostingSpec, TreeEnsemble
from salescast.operators.series import FEATURES
from salescast.runtime import checkpoint

LABEL = "target_y"

# MLlib samples each partition to choose split thresholds, so the partition count affects the model, like the seed.
PARTITIONS = 4

# MLlib trees store a dense rows-by-counties matrix. Above this many counties, train with ``sparse_trees`` instead.
DENSE_COUNTIES = 256


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with squared error loss. Trees after the first are scaled by ``learning_rate``."""

    kind: ClassVar[str] = "boosted"
    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    partitions: int = PARTITIONS

    def stages(self) -> list[Estimator]:
        booster = GBTRegressor(
            labelCol=LABEL,
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            seed=self.seed,
        )
        return [booster]

    def growth(self, fold: int = 1) -> BoostingSpec:
        return BoostingSpec(self.trees, self.depth, self.learning_rate, fold)

    def fit_sparse(
        self, matrix_df: DataFrame, input_cols: Sequence[str]
    ) -> TreeEnsemble:
        (booster,) = sparse_trees.fit_boosted_trees(
            matrix_df, input_cols, LABEL, [self.growth()], self.seed
        )
        return booster


@dataclass(frozen=True)
class Forest:
    """A random forest. Daily sales are noisy, so every leaf averages at least ``leaf_rows`` days.

    Bootstrapping is disabled so no tree can be empty. Trees differ because each split uses a random third of the inputs.
    """

    kind: ClassVar[str] = "forest"
    trees: int = 40
    depth: int = 7
    leaf_rows: int = 10
    seed: int = 42
    partitions: int = PARTITIONS

    def stages(self) -> list[Estimator]:
        forest = RandomForestRegressor(
            labelCol=LABEL,
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            bootstrap=False,
            featureSubsetStrategy="onethird",
            seed=self.seed,
        )
        return [forest]

    def fit_sparse(
        self, matrix_df: DataFrame, input_cols: Sequence[str]
    ) -> TreeEnsemble:
        return sparse_trees.fit_forest(
            matrix_df,
            input_cols,
            LABEL,
            self.trees,
            self.depth,
            self.leaf_rows,
            self.seed,
        )


@dataclass(frozen=True)
class Linear:
    """Ordinary least squares with an intercept and no regularization."""

    kind: ClassVar[str] = "linear"
    partitions: int = PARTITIONS

    def stages(self) -> list[Estimator]:
        # The county indicators are collinear with the intercept, so MLlib solves the normal equations iteratively.
        # The solver only fully converges on centred inputs, as features such as the year are nearly constant.
        return [
            StandardScaler(
                inputCol="features", outputCol="centred_features", withMean=True
            ),
            LinearRegression(
                featuresCol="centred_features", labelCol=LABEL, maxIter=2000, tol=1e-12
            ),
        ]

    def sparse_stages(self, feature_count: int) -> list[Estimator | Transformer]:
        """Build the same regression without centring the county indicators, which would make them dense."""
        return [
            VectorSlicer(
                inputCol="features",
                outputCol="measures",
                indices=list(range(feature_count)),
            ),
            StandardScaler(
                inputCol="measures", outputCol="centred_measures", withMean=True
            ),
            VectorAssembler(
                inputCols=["centred_measures", "county_indicators"],
                outputCol="centred_features",
            ),
            self.stages()[-1],
        ]


Regressor = Boosted | Forest | Linear


def input_stages(features: Sequence[str] = FEATURES) -> list[Estimator | Transformer]:
    """Return the stages that build the ``features`` vector. Null or unseen counties are encoded as all zeros."""
    return [
        # Add a prefix: MLlib names vector slots after labels and rejects empty names, but "" is a valid county.
        SQLTransformer(
            statement="SELECT *, concat('county_', county) AS county_label FROM __THIS__"
        ),
        StringIndexer(
            inputCol="county_label",
            outputCol="county_index",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCol="county_index", outputCol="county_indicators", dropLast=True
        ),
        VectorAssembler(
            inputCols=[*features, "county_indicators"], outputCol="features"
        ),
    ]


def fit(
    regressor: Regressor, train_df: DataFrame, features: Sequence[str] = FEATURES
) -> PipelineModel | None:
    """Fit a model, or return None if ``train_df`` is empty. The model stores its own feature and county lists."""
    if train_df.isEmpty():
        return None
    encoder = Pipeline(stages=input_stages(features)).fit(train_df)
    if not has_many_counties(encoder):
        stages, extra_cols = regressor.stages(), []
    elif isinstance(regressor, Linear):
        stages = regressor.sparse_stages(len(features))
        extra_cols = ["county_indicators"]
    else:
        matrix_df, input_cols = sparse_matrix(
            encoder, train_df.withColumn("block", F.lit(0)), regressor.partitions
        )
        return PipelineModel(
            [
                *_county_numbering(encoder).stages,
                regressor.fit_sparse(matrix_df, input_cols),
            ]
        )
    matrix_df = input_matrix(
        encoder.transform(train_df), regressor.partitions, *extra_cols
    )
    return PipelineModel(
        [*encoder.stages, *Pipeline(stages=stages).fit(matrix_df).stages]
    )


def has_converged(model: PipelineModel | None) -> bool | None:
    """Return whether a newly fitted model converged before its iteration limit, or None if it has no solver."""
    last_stage = model.stages[-1] if model else None
    if not isinstance(last_stage, LinearRegressionModel):
        return None
    return last_stage.summary.totalIterations < last_stage.getMaxIter()


def input_matrix(
    encoded_df: DataFrame, num_partitions: int, *extra_cols: str
) -> DataFrame:
    """Select ``features`` and labels from ``encoded_df``, with the same partitioning and row order on any cluster.

    The result is checkpointed because MLlib zips rows with their running predictions by position, so the row
    order must stay the same after an executor is lost.
    """
    partitioned_df = _repartition_and_sort(encoded_df, num_partitions)
    # Indicators split the same way when treated as continuous, which avoids MLlib's minimum row count for categoricals.
    numeric_metadata = {
        "ml_attr": {
            "num_attrs": encoded_df.schema["features"].metadata["ml_attr"]["num_attrs"]
        }
    }
    return checkpoint(
        partitioned_df.select(
            F.col("features").alias("features", metadata=numeric_metadata),
            LABEL,
            *extra_cols
        )
    )


def has_many_counties(encoder: PipelineModel) -> bool:
    """Return whether the fitted ``input_stages`` indexed too many counties for MLlib's trees."""
    return len(_county_numbering(encoder).stages[-1].labels) > DENSE_COUNTIES


def sparse_matrix(
    encoder: PipelineModel, rows: DataFrame, num_partitions: int
) -> tuple[DataFrame, list[str]]:
    """Like ``input_matrix``, but with separate feature and county index columns. Also return those column names."""
    *features, _ = encoder.stages[-1].getInputCols()
    county_index = F.col("county_index").alias("county_index", metadata={})
    indexed_df = (
        _county_numbering(encoder)
        .transform(rows)
        .select("county", "ds", *features, county_index, LABEL, "block")
    )
    return checkpoint(
        _repartition_and_sort(indexed_df, num_partitions).drop("county", "ds")
    ), [*features, "county_index"]


def predict(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``prediction`` column, null if ``model`` is None. Requires ``county`` and the feature columns."""
    if model is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(rows).select(*rows.columns, "prediction")


def rmse_by_tree_count(model: PipelineModel, rows: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting iteration in a single pass over ``rows``."""
    *encoders, booster = model.stages
    return [
        mse**0.5
        for mse in booster.evaluateEachIteration(
            PipelineModel(encoders).transform(rows), "squared"
        )
    ]


def feature_importances(
    forest: Forest, train_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Fit a random forest and return its impurity-based feature importances, all 0 if there are no rows or splits."""
    if train_df.isEmpty():
        return dict.fromkeys(features, 0.0)
    encoded_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    (estimator,) = forest.stages()
    importances = estimator.fit(
        input_matrix(encoded_df, forest.partitions)
    ).featureImportances
    return dict(zip(features, importances.toArray().tolist(), strict=True))


def _county_numbering(encoder: PipelineModel) -> PipelineModel:
    return PipelineModel(encoder.stages[:2])


def _repartition_and_sort(rows: DataFrame, num_partitions: int) -> DataFrame:
    return rows.repartition(num_partitions, "county", "ds").sortWithinPartitions(
        "county", "ds"
    )
