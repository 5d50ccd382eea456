"""Random search over gradient boosting hyperparameters, evaluated with time series cross-validation."""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.models import sparse_trees
from salescast.models.regressors import (
    LABEL,
    Boosted,
    has_many_counties,
    input_matrix,
    input_stages,
    sparse_matrix,
)
from salescast.operators.series import FEATURES
from salescast.operators.splits import TRAIN, build_expanding_folds, with_time_blocks
from salescast.runtime import create_literal_df, map_concurrently

SEARCH_METRICS = ("rmse", "mae", "r2")
_CONCURRENT_FITS = 10

# Hyperparameters and the fold to fit them on.
FoldFit = tuple[Boosted, int]


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter values to sample. ``shapes`` are (depth, learning rate) pairs, each costing one fit per fold.

    The ``incumbent`` (the production model by default) is always the first trial, so other candidates must beat it.
    """

    trees: Sequence[int] = range(5, 201, 5)
    shapes: Sequence[tuple[int, float]] = ((6, 0.1), (2, 0.2))
    incumbent: Boosted = Boosted()

    def draw(self, num_trials: int, seed: int) -> list[Boosted]:
        """Sample ``num_trials`` distinct candidates, starting with the incumbent."""
        baseline = replace(self.incumbent, seed=seed)
        grid = (
            replace(baseline, trees=trees, depth=depth, learning_rate=rate)
            for trees, (depth, rate) in product(self.trees, self.shapes)
        )
        return [
            baseline,
            *random.Random(seed).sample(
                [params for params in grid if params != baseline], num_trials - 1
            ),
        ]


def cross_validate(
    df: DataFrame,
    candidates: Sequence[Boosted],
    folds: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per ``trial`` and ``fold``, with each of the ``SEARCH_METRICS`` and its mean across folds.

    The first n trees of a boosted model equal a model trained with n trees, so candidates that differ
    only in tree count share one fit. Returns an empty DataFrame if any fold would be empty.
    """
    spark = df.sparkSession
    blocked = with_time_blocks(df, folds)
    losses = []
    if blocked.select("block").distinct().count() > folds:
        encoder = Pipeline(stages=input_stages(features)).fit(blocked)
        trial_groups: dict[Boosted, dict[int, Boosted]] = {}
        for trial, candidate in enumerate(candidates, start=1):
            trial_groups.setdefault(replace(candidate, trees=0), {})[trial] = candidate
        slowest_first = sorted(trial_groups, key=lambda params: -params.depth)
        fits = list(
            product(
                (trial_groups[params] for params in slowest_first), range(1, folds + 1)
            )
        )
        largest_fits = [
            (max(trials.values(), key=lambda candidate: candidate.trees), fold)
            for trials, fold in fits
        ]
        fit_all = _fit_batched if has_many_counties(encoder) else _fit_concurrently
        encoded, boosters = fit_all(
            encoder, blocked, candidates[0].partitions, largest_fits
        )
        fitted = [
            (boosters[key], *fit) for key, fit in zip(largest_fits, fits, strict=True)
        ]
        for fold_losses in map_concurrently(
            spark, lambda fit: _fold_losses(encoded, *fit), fitted, _CONCURRENT_FITS
        ):
            losses.extend(fold_losses)

    schema = "trial int, fold int, trees int, depth int, learning_rate double, mse double, mae double"
    return (
        create_literal_df(spark, losses, schema)
        .join(_fold_stats(blocked, folds), "fold")
        .withColumns(
            {"rmse": F.sqrt("mse"), "r2": 1 - F.try_divide("mse", "test_variance")}
        )
        .withColumns(
            {
                f"mean_{name}": F.avg(name).over(Window.partitionBy("trial"))
                for name in SEARCH_METRICS
            }
        )
        .drop("mse", "test_variance")
    )


def _fit_concurrently(
    encoder: PipelineModel, blocked: DataFrame, partitions: int, fits: Sequence[FoldFit]
) -> tuple[DataFrame, dict[FoldFit, Transformer]]:
    """Run ``fits`` concurrently with MLlib and return the encoded rows and a booster for each fit."""
    encoded = input_matrix(encoder.transform(blocked), partitions, "block")

    def fit_fold(fit: FoldFit) -> Transformer:
        params, fold = fit
        (estimator,) = params.stages()
        return estimator.fit(encoded.filter(F.col("block") < fold))

    boosters = map_concurrently(blocked.sparkSession, fit_fold, fits, _CONCURRENT_FITS)
    return encoded, dict(zip(fits, boosters, strict=True))


def _fit_batched(
    encoder: PipelineModel, blocked: DataFrame, partitions: int, fits: Sequence[FoldFit]
) -> tuple[DataFrame, dict[FoldFit, Transformer]]:
    """Like ``_fit_concurrently``, but for high county cardinality. Fits with the same seed share passes over the data."""
    encoded, inputs = sparse_matrix(encoder, blocked, partitions)
    boosters = {}
    for seed in {params.seed for params, _ in fits}:
        tree_configs = {
            (params, fold): params.growth(fold)
            for params, fold in fits
            if params.seed == seed
        }
        models = sparse_trees.fit_boosted_trees(
            encoded, inputs, LABEL, list(tree_configs.values()), seed
        )
        boosters.update(zip(tree_configs, models, strict=True))
    return encoded, boosters


def _fold_losses(
    encoded: DataFrame, booster: Transformer, trials: dict[int, Boosted], fold: int
) -> list[tuple]:
    """Compute one fold's test losses for all ``trials`` from ``booster``, the model of the trial with the most trees."""
    test_df = encoded.filter(F.col("block") == fold)
    mse, mae = (
        booster.evaluateEachIteration(test_df, loss) for loss in ("squared", "absolute")
    )
    return [
        (
            trial,
            fold,
            params.trees,
            params.depth,
            params.learning_rate,
            mse[params.trees - 1],
            mae[params.trees - 1],
        )
        for trial, params in trials.items()
    ]


def _fold_stats(blocked: DataFrame, folds: int) -> DataFrame:
    """Compute each fold's row counts, test variance and the baseline RMSE of predicting the mean training label."""
    is_training = F.col("split") == TRAIN
    training_label = F.when(is_training, F.col(LABEL))
    test_label = F.when(~is_training, F.col(LABEL))
    bias = F.avg(test_label) - F.avg(training_label)
    return (
        build_expanding_folds(blocked, folds)
        .groupBy("fold")
        .agg(
            F.count(training_label).alias("train_rows"),
            F.count(test_label).alias("test_rows"),
            F.sqrt(F.var_pop(test_label) + bias * bias).alias("baseline_rmse"),
            F.var_pop(test_label).alias("test_variance"),
        )
    )
