import numpy as np
import pytest

from salescast.operators.drift import feature_drift
from salescast.operators.series import HISTORY_FEATURES
from salescast.plans.serving import payload_feature_drift
from salescast.runtime import create_literal_df
from tests.support import INF, NAN

SCHEMA = "steady double, doubled int, constant double, unsent double"


def test_drift_matches_reference_computation(spark):
    values = range(1, 101)
    train_df = create_literal_df(spark, [(n, n, 7, n) for n in values], SCHEMA)
    serving_df = create_literal_df(
        spark, [*((n, 2 * n, 7, None) for n in values), (NAN, None, INF, NAN)], SCHEMA
    )
    report = {
        row.feature: tuple(row)[1:]
        for row in feature_drift(train_df, serving_df, train_df.columns).collect()
    }

    bin_freqs = (
        np.bincount(np.searchsorted(range(10, 100, 10), [2 * n for n in values])) / 100
    )
    assert report == {
        "steady": (100, 100, 0, 0, False),
        "doubled": (
            100,
            100,
            50,
            pytest.approx(np.sum((bin_freqs - 0.1) * np.log(bin_freqs / 0.1))),
            True,
        ),
        "constant": (100, 100, 0, 0, False),
        "unsent": (100, 0, 0, None, None),
    }


def test_payload_drift_report_covers_all_history_features(spark, data_dir):
    report = payload_feature_drift(spark, data_dir).collect()

    assert sorted(row.feature for row in report) == sorted(HISTORY_FEATURES)
    assert all(
        row.stability_index >= 0 and row.out_of_range <= row.asked_values
        for row in report
    )
