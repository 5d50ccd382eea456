"""Histogram-based regression trees for a few features plus high-cardinality county indicators.

MLlib stores indicators densely, so its memory use and runtime scale with rows times counties. Here each row stores
only its county index. Rows are binned once and cached in blocks partitioned by county. At each tree level, every task
aggregates its block by node and bin and reports its best county split. The inputs, candidate splits and gain match
MLlib's, and the size of a task's result is independent of the number of counties.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.runtime import get_shared_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
BLOCK_ROWS = 150_000
_THRESHOLD_ROWS = 10_000
_CHECKPOINT_TREES = 20
_DIRECT_BLOCKS = 64
_FOREST_BATCH_SIZE = 10
# Treat gains within rounding error as ties. The lowest input index wins, regardless of partitioning or row order.
_TIE_FACTOR = 1 - 1e-9

# A tree is an array of nodes. A row goes to the right child (``left + 1``) if it matches ``county`` or its ``feature``
# exceeds ``threshold``, the upper edge of ``bin``. A leaf's ``left`` is its own index. ``value`` is the mean target
# over the node's ``rows``.
_NODE_DTYPE = np.dtype(
    [(name, "i8") for name in ("left", "feature", "bin", "county")]
    + [(name, "f8") for name in ("threshold", "rows", "value")]
)


class BoostingSpec(NamedTuple):
    """Hyperparameters for one boosted ensemble, trained on rows where ``block < fold``."""

    trees: int
    depth: int
    learning_rate: float
    fold: int = 1


class TreeEnsemble(
    Transformer, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that predicts the weighted sum of its trees. The last input column is the county index."""

    trees = Param(Params._dummy(), "trees", "the weight and the nodes of each tree")

    @classmethod
    def of(
        cls,
        input_cols: Sequence[str],
        label_col: str,
        trees: Sequence[tuple[float, np.ndarray]],
    ) -> "TreeEnsemble":
        serializable_trees = [(weight, nodes.tolist()) for weight, nodes in trees]
        return cls()._set(
            inputCols=list(input_cols), labelCol=label_col, trees=serializable_trees
        )

    def evaluateEachIteration(self, dataset: DataFrame, loss: str) -> list[float]:
        """Compute the mean ``squared`` or ``absolute`` error after each tree, like MLlib's ``GBTRegressionModel``."""
        trees = self._weighted_trees()
        power = {"absolute": 1, "squared": 2}[loss]

        def sum_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = _as_matrix(batch.columns)
                sums = [
                    (np.abs(values[-1] - y_pred) ** power).sum()
                    for y_pred in _staged_predictions(trees, values[:-1])
                ]
                yield pa.record_batch(
                    {
                        "tree": np.arange(len(sums)),
                        "loss": sums,
                        "rows": [len(batch)] * len(sums),
                    }
                )

        input_df = dataset.select(*self.getInputCols(), self.getLabelCol())
        losses_df = input_df.mapInArrow(
            sum_batch_losses, "tree bigint, loss double, rows bigint"
        )
        return [
            mean
            for _, mean in sorted(
                losses_df.groupBy("tree").agg(F.sum("loss") / F.sum("rows")).collect()
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self._weighted_trees()

        @F.arrow_udf("double")
        def predict_udf(*columns: pa.Array) -> pa.Array:
            *_, predictions = _staged_predictions(trees, _as_matrix(columns))
            return pa.array(predictions)

        return dataset.withColumn("prediction", predict_udf(*self.getInputCols()))

    def _weighted_trees(self) -> list[tuple[float, np.ndarray]]:
        return [
            (weight, np.array(list(map(tuple, nodes)), _NODE_DTYPE))
            for weight, nodes in self.getOrDefault(self.trees)
        ]


def fit_boosted_trees(
    rows: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    specs: Sequence[BoostingSpec],
    seed: int,
) -> list[TreeEnsemble]:
    """Fit one squared-error boosted ensemble per spec, sharing each pass over the data. The first tree has no shrinkage."""
    blocks, thresholds, roots = _binned_blocks(
        rows, input_cols, label_col, [spec.fold for spec in specs], seed
    )
    ensembles = [[] for _ in specs]
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for iteration in range(max(spec.trees for spec in specs)):
            if iteration % _CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            active_ids = [
                model_id
                for model_id, spec in enumerate(specs)
                if iteration < spec.trees
            ]
            trees = _grow(
                blocks,
                thresholds,
                roots,
                [(model_id, specs[model_id].depth) for model_id in active_ids],
            )
            steps = {}
            for model_id, tree in zip(active_ids, trees, strict=True):
                weight = specs[model_id].learning_rate if iteration else 1.0
                steps[model_id] = weight, tree
                ensembles[model_id].append(steps[model_id])
                roots[model_id] = roots[model_id][0], roots[model_id][1] * (1 - weight)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_residuals, steps=steps)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(blocks)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return [TreeEnsemble.of(input_cols, label_col, trees) for trees in ensembles]


def fit_forest(
    rows: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    trees: int,
    depth: int,
    leaf_rows: int,
    seed: int,
) -> TreeEnsemble:
    """Fit a random forest without bootstrapping. Each node considers a random third of the features and counties."""
    blocks, thresholds, roots = _binned_blocks(rows, input_cols, label_col, [1], seed)
    rng, fitted_trees = np.random.default_rng(seed % 2**64), []
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while len(fitted_trees) < trees:
            tree_specs = [(0, depth)] * min(
                _FOREST_BATCH_SIZE, trees - len(fitted_trees)
            )
            fitted_trees += _grow(blocks, thresholds, roots, tree_specs, leaf_rows, rng)
    finally:
        blocks.unpersist()
    return TreeEnsemble.of(
        input_cols, label_col, [(1 / trees, tree) for tree in fitted_trees]
    )


def _binned_blocks(
    rows: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    folds: Sequence[int],
    seed: int,
) -> tuple[RDD, list[np.ndarray], list[tuple[int, float]]]:
    """Return binned blocks of about ``BLOCK_ROWS`` rows, plus each fold's thresholds, row count and mean label.

    Each block holds one (bin indices, county indices, targets) tuple per fold, sorted by ascending county index.
    """
    *feature_cols, county_col = input_cols
    get_shared_folder(rows.sparkSession)
    block_stats = sorted(
        rows.groupBy("block").agg(F.count("*"), F.sum(label_col)).collect()
    )
    thresholds, roots = {}, {}
    for fold in set(folds):
        _, count, label_sum = map(
            sum,
            zip(*(stats for stats in block_stats if stats.block < fold), strict=True),
        )
        if not math.isfinite(label_sum):
            raise ValueError("Labels must be finite")
        sample = _threshold_sample(
            rows.filter(F.col("block") < fold).select(*feature_cols), count, seed
        )
        thresholds[fold] = np.array(
            [_thresholds(values, min(count, _THRESHOLD_ROWS)) for values in sample]
        )
        roots[fold] = count, label_sum / count

    def bin_partition(records: Iterator[tuple]) -> Iterator[list[tuple]]:
        matrix = np.fromiter(chain.from_iterable(records), float).reshape(
            -1, len(input_cols) + 2
        )
        fold_data = {}
        for fold, edges in thresholds.items():
            *values, counties, targets, _ = matrix[matrix[:, -1] < fold].T
            bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
            fold_data[fold] = bins, counties.astype(np.int32), targets.copy()
        yield [fold_data[fold] for fold in folds]

    num_blocks = math.ceil(sum(count for count, _ in roots.values()) / BLOCK_ROWS)
    train_df = rows.filter(F.col("block") < max(folds)).select(
        *input_cols, label_col, "block"
    )
    partitioned_df = train_df.repartition(
        max(num_blocks, rows.rdd.getNumPartitions()), county_col
    )
    blocks = partitioned_df.sortWithinPartitions(
        county_col, "block", *feature_cols, label_col
    ).rdd.mapPartitions(bin_partition)
    return blocks, [thresholds[fold] for fold in folds], [roots[fold] for fold in folds]


def _threshold_sample(rows: DataFrame, count: int, seed: int) -> np.ndarray:
    """Sample about ``_THRESHOLD_ROWS`` rows for computing bin thresholds, using the same sampler and seed as MLlib."""
    if count > _THRESHOLD_ROWS:
        spark = rows.sparkSession
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(
            False, _THRESHOLD_ROWS / count, sample_seed
        )
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    return _as_matrix(rows.toArrow().columns)


def _thresholds(sample: np.ndarray, expected_size: int) -> list[float]:
    """Compute the upper edges of equal-frequency bins. As in MLlib, the sample is zero-padded to ``expected_size``."""
    non_zero = sample[sample != 0]
    values, counts = np.unique(
        np.pad(non_zero, (0, max(expected_size - len(non_zero), 0))), return_counts=True
    )
    cum_counts, edges = counts.cumsum().tolist(), []
    for index in range(1, len(values)):
        target = (len(edges) + 1) * expected_size / BINS
        if len(values) <= BINS or abs(cum_counts[index - 1] - target) < abs(
            cum_counts[index] - target
        ):
            edges.append((values[index - 1] + values[index]) / 2)
    return edges + [math.inf] * (BINS + 1 - len(edges))


def _grow(
    blocks: RDD,
    thresholds: Sequence[np.ndarray],
    roots: Sequence[tuple[int, float]],
    wanted: Sequence[tuple[int, int]],
    leaf_rows: int = 1,
    chance: np.random.Generator | None = None,
) -> list[np.ndarray]:
    """Grow one tree per (model index, max depth) pair in ``wanted``, using one Spark job per level.

    If given, ``chance`` is the random generator used for feature subsampling.
    """
    trees = [
        np.array([_make_leaf(0, *roots[model_id])], _NODE_DTYPE)
        for model_id, _ in wanted
    ]
    frontier_starts = [0] * len(wanted)
    for level in range(max(depth for _, depth in wanted)):
        active_trees = {}
        for index, (model_id, depth) in enumerate(wanted):
            if level < depth and (
                frontier_size := len(trees[index]) - frontier_starts[index]
            ):
                salts = (
                    chance.integers(2**64, size=(2, frontier_size, 1), dtype=np.uint64)
                    if chance
                    else None
                )
                active_trees[index] = (
                    model_id,
                    trees[index],
                    frontier_starts[index],
                    salts,
                )
        if not active_trees:
            break
        histograms = blocks.map(
            partial(
                _block_histograms,
                growing=list(active_trees.values()),
                leaf_rows=leaf_rows,
            )
        )
        merged = (
            histograms.reduce(_merge_histograms)
            if blocks.getNumPartitions() <= _DIRECT_BLOCKS
            else histograms.treeReduce(_merge_histograms)
        )
        for (index, (model_id, tree, first, salts)), level_stats in zip(
            active_trees.items(), merged, strict=True
        ):
            frontier_starts[index] = len(tree)
            trees[index] = _split_nodes(
                tree, first, salts, leaf_rows, thresholds[model_id], *level_stats
            )
    return trees


def _block_histograms(
    block: list[tuple], growing: list[tuple], leaf_rows: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the block's histograms and best county split for each tree's frontier nodes.

    Histograms hold row counts and centred target sums by feature and bin.
    """
    results = []
    for model_id, tree, first, salts in growing:
        bins, counties, targets = block[model_id]
        leaf_ids, frontier_size = (
            _assign_leaves(tree, "bin", bins, counties),
            len(tree) - first,
        )
        centred = targets - tree["value"][leaf_ids]
        # Route rows in finalized leaves to a dummy node that is dropped from the histogram.
        nodes = np.where(leaf_ids < first, frontier_size, leaf_ids - first)
        histogram = np.stack(
            [
                _build_histogram(nodes, frontier_size, values, BINS + 2, centred)
                for values in bins
            ],
            axis=2,
        )

        best_splits = np.zeros((4, frontier_size))
        if len(counties):
            is_county_start = np.diff(counties, prepend=-1) > 0
            county_ids = counties[is_county_start]
            counts, sums = _build_histogram(
                nodes,
                frontier_size,
                is_county_start.cumsum() - 1,
                len(county_ids),
                centred,
            )
            gains = _split_gains(
                counts, sums, tree["rows"][first:, None], leaf_rows
            ) * _feature_subset_mask(salts, len(bins) + county_ids)
            best_index = np.arange(frontier_size), _argmax_with_tolerance(gains)
            best_splits = np.array(
                [
                    gains[best_index],
                    county_ids[best_index[1]],
                    counts[best_index],
                    sums[best_index],
                ]
            )
        results.append((histogram, best_splits))
    return results


def _merge_histograms(some: list[tuple], others: list[tuple]) -> list[tuple]:
    merged = []
    for (histogram_a, best_a), (histogram_b, best_b) in zip(some, others, strict=True):
        prefer_b = np.where(
            best_b[1] < best_a[1],
            best_b[0] >= best_a[0] * _TIE_FACTOR,
            best_b[0] * _TIE_FACTOR > best_a[0],
        )
        merged.append((histogram_a + histogram_b, np.where(prefer_b, best_b, best_a)))
    return merged


def _split_nodes(
    tree: np.ndarray,
    first: int,
    salts: np.ndarray | None,
    leaf_rows: int,
    thresholds: np.ndarray,
    histogram: np.ndarray,
    best_county_splits: np.ndarray,
) -> np.ndarray:
    """Return ``tree`` with each node from index ``first`` onward split into two leaves if the gain is positive."""
    counts, sums = histogram.cumsum(axis=3)
    gains = _split_gains(counts, sums, tree["rows"][first:, None, None], leaf_rows)
    gains = (
        gains * _feature_subset_mask(salts, np.arange(len(thresholds)))[..., None]
    ).reshape(len(gains), -1)
    nodes = tree.tolist()
    for index, best_split in enumerate(_argmax_with_tolerance(gains).tolist()):
        *_, rows, value = nodes[first + index]
        county_gain, county, count, target_sum = best_county_splits[:, index]
        if county_gain * _TIE_FACTOR > gains[index, best_split]:
            rule = (0, BINS + 1, int(county), math.inf)
            count = rows - count
            target_sum = -target_sum
        elif gains[index, best_split] > 0:
            feature, last_bin = divmod(best_split, counts.shape[2])
            rule = feature, last_bin, -1, thresholds[feature, last_bin]
            count = counts[index, feature, last_bin]
            target_sum = sums[index, feature, last_bin]
        else:
            continue
        left = len(nodes)
        nodes[first + index] = left, *rule, rows, value
        nodes.append(_make_leaf(left, count, value + target_sum / count))
        nodes.append(
            _make_leaf(left + 1, rows - count, value - target_sum / (rows - count))
        )
    return np.array(nodes, _NODE_DTYPE)


def _make_leaf(index: int, rows: float, value: float) -> tuple:
    return index, 0, BINS + 1, -1, math.inf, rows, value


def _build_histogram(
    nodes: np.ndarray,
    num_nodes: int,
    keys: np.ndarray,
    num_keys: int,
    values: np.ndarray,
) -> np.ndarray:
    flat_indices = nodes * num_keys + keys
    counts_and_sums = [
        np.bincount(flat_indices, weights, (num_nodes + 1) * num_keys)
        for weights in (None, values)
    ]
    return np.array(counts_and_sums, float).reshape(2, num_nodes + 1, num_keys)[
        :, :num_nodes
    ]


def _split_gains(
    counts: np.ndarray, sums: np.ndarray, rows: np.ndarray, leaf_rows: int
) -> np.ndarray:
    """Compute each split's squared error reduction from a child's ``counts`` and centred ``sums`` and its parent's ``rows``."""
    is_valid = (counts >= leaf_rows) & (rows - counts >= leaf_rows)
    return np.where(
        is_valid, sums * sums * rows / np.maximum(counts * (rows - counts), 1), 0
    )


def _argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    return (gains >= gains.max(axis=1, keepdims=True) * _TIE_FACTOR).argmax(axis=1)


def _feature_subset_mask(salts: np.ndarray | None, input_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the inputs each node may split on, or all inputs if ``salts`` is None.

    A salted hash selects about a third of the inputs, so every task picks the same subset.
    """
    if salts is None:
        return np.ones((1, len(input_ids)), bool)
    hashed = (input_ids.astype(np.uint64) + salts[0]) * salts[1]
    return (((hashed ^ (hashed >> 32)) * salts[1]) >> 32) % 3 == 0


def _assign_leaves(
    tree: np.ndarray, limit: str, values: np.ndarray, counties: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index, comparing ``values`` (features by rows) with the node field named by ``limit``."""
    left = tree["left"]
    offsets = tree["feature"] * len(counties)
    split_points = tree[limit]
    split_counties = tree["county"]
    row_indices = np.arange(len(counties))
    nodes = np.zeros(len(counties), np.int64)
    level_nodes = np.zeros(1, np.int64)
    while len(parents := level_nodes[left[level_nodes] != level_nodes]):
        goes_right = (
            values.take(offsets[nodes] + row_indices) > split_points[nodes]
        ) | (counties == split_counties[nodes])
        nodes = left[nodes] + goes_right
        level_nodes = np.concatenate([left[parents], left[parents] + 1])
    return nodes


def _update_residuals(
    block: list[tuple], steps: dict[int, tuple[float, np.ndarray]]
) -> list[tuple]:
    """Return ``block`` with the weighted predictions of each model's latest tree subtracted from its targets."""
    updated_block = list(block)
    for model_id, (weight, tree) in steps.items():
        bins, counties, targets = block[model_id]
        updated_block[model_id] = (
            bins,
            counties,
            targets
            - weight * tree["value"][_assign_leaves(tree, "bin", bins, counties)],
        )
    return updated_block


def _staged_predictions(
    trees: Sequence[tuple[float, np.ndarray]], inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cumulative predictions after each tree. The same array is reused and updated in place."""
    predictions = np.zeros(inputs.shape[1])
    for weight, tree in trees:
        predictions += (
            weight
            * tree["value"][_assign_leaves(tree, "threshold", inputs[:-1], inputs[-1])]
        )
        yield predictions


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    )
