"""Tests for model training when there are too many counties for dense one-hot features in MLlib."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from salescast.models import regressors, sparse_trees
from salescast.models.regressors import LABEL, Boosted, Forest, Linear
from salescast.models.tuning import cross_validate
from salescast.runtime import create_literal_df, materialize
from tests.support import day, rmse, collect_sorted_rows

FEATURE_COLUMNS = ("level", "weekday")
COUNTIES, DAYS = 300, 36


@pytest.fixture(scope="module")
def rows(spark):
    """Build over 10,000 training rows, so that bin boundaries are computed from a sample.

    Two counties have label offsets that only their one-hot indicators can explain.
    """
    rng = np.random.default_rng(0)
    offsets = {7: 300.0, 280: -200.0}
    samples = [
        (county, n, rng.normal()) for county in range(COUNTIES) for n in range(DAYS)
    ]
    labelled = [
        (
            f"C{county}",
            day(n),
            level,
            n % 7,
            20 * level + 5 * (n % 7) + offsets.get(county, 0) + rng.normal(),
        )
        for county, n, level in samples
    ]
    schema = f"county string, ds date, level double, weekday int, {LABEL} double"
    return materialize(create_literal_df(spark, labelled, schema))


def predictions(df, model) -> list[float]:
    return [
        value
        for *_, value in collect_sorted_rows(
            regressors.predict(df, model), "county", "ds", "prediction"
        )
    ]


def forbid_dense_fits(monkeypatch) -> None:
    """Fail the test if an MLlib tree model is fitted on one-hot county features.

    Feature ranking is still allowed, as it fits a random forest without them.
    """
    original_fit = Pipeline._fit

    def fit_unless_forest(pipeline, df):
        assert not any(
            isinstance(stage, RandomForestRegressor) for stage in pipeline.getStages()
        )
        return original_fit(pipeline, df)

    monkeypatch.setattr(Pipeline, "_fit", fit_unless_forest)
    monkeypatch.setattr(
        GBTRegressor,
        "_fit",
        lambda *_: pytest.fail("every row got a cell for every county"),
    )


def test_sparse_cross_validation_matches_mllib_and_shares_passes_across_folds(
    rows, monkeypatch
):
    def compute_losses():
        return np.array(
            collect_sorted_rows(
                cross_validate(rows, candidates, 2, FEATURE_COLUMNS),
                "trial",
                "fold",
                "rmse",
                "mae",
            )
        )

    candidates = [
        Boosted(trees=3, depth=3),
        Boosted(trees=1, depth=3),
        Boosted(trees=2, depth=2, learning_rate=0.2),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(regressors, "DENSE_COUNTIES", COUNTIES)
        expected = compute_losses()
    forbid_dense_fits(monkeypatch)
    tree_batches = []
    original_grow = sparse_trees._grow
    monkeypatch.setattr(
        sparse_trees,
        "_grow",
        lambda *args: tree_batches.append(original_grow(*args)) or tree_batches[-1],
    )

    assert compute_losses() == pytest.approx(expected)
    assert list(map(len, tree_batches)) == [4, 4, 2]


def test_sparse_boosted_model_matches_mllib_after_save_and_load(
    rows, monkeypatch, tmp_path
):
    model_config = Boosted(trees=4, depth=4)
    scoring_df = rows.union(
        rows.where("county = 'C7'").withColumn(
            "county", F.explode(F.lit(["UNSEEN", None]))
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(regressors, "DENSE_COUNTIES", COUNTIES)
        expected = regressors.fit(model_config, rows, FEATURE_COLUMNS)
    forbid_dense_fits(monkeypatch)
    regressors.fit(model_config, rows, FEATURE_COLUMNS).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))

    assert predictions(scoring_df, loaded) == pytest.approx(
        predictions(scoring_df, expected)
    )
    assert regressors.rmse_by_tree_count(loaded, rows) == pytest.approx(
        regressors.rmse_by_tree_count(expected, rows)
    )


def test_sparse_forest_learns_county_offsets_regardless_of_block_size(
    rows, monkeypatch
):
    forbid_dense_fits(monkeypatch)
    model = regressors.fit(Forest(trees=10), rows, FEATURE_COLUMNS)
    scored = regressors.predict(rows, model).toPandas()
    county_means = scored.groupby("county").prediction.mean()

    assert (county_means.idxmax(), county_means.idxmin()) == ("C7", "C280")
    assert rmse(scored[LABEL], scored.prediction) < 0.5 * scored[LABEL].std()
    assert scored.prediction.between(scored[LABEL].min(), scored[LABEL].max()).all()
    monkeypatch.setattr(sparse_trees, "BLOCK_ROWS", 1_600)
    assert predictions(
        rows, regressors.fit(Forest(trees=10), rows, FEATURE_COLUMNS)
    ) == pytest.approx(predictions(rows, model))


def test_linear_model_keeps_one_hot_features_sparse_and_matches_least_squares(rows):
    model = regressors.fit(Linear(), rows, FEATURE_COLUMNS)
    scored = regressors.predict(rows, model).toPandas()
    features = np.column_stack(
        [
            scored[list(FEATURE_COLUMNS)],
            *(scored.county == f"C{n}" for n in range(COUNTIES)),
        ]
    )
    expected = features @ np.linalg.lstsq(features, scored[LABEL], rcond=None)[0]

    assert (
        model.transform(rows).first().centred_features.numNonzeros()
        <= len(FEATURE_COLUMNS) + 1
    )
    assert scored.prediction.to_numpy() == pytest.approx(expected, abs=1e-4)
