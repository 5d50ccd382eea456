from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescast.functions.dates import calendar_features
from salescast.operators import encoding, series, splits
from salescast.operators.series import HISTORY_FEATURES
from salescast.plans.features import line_derived_features
from salescast.runtime import create_literal_df
from tests.support import (
    NAN,
    assert_rows_equal,
    day,
    write_input_tables,
    collect_sorted_rows,
    sales_frame,
)


def daily(spark, **values_by_county):
    """Build a daily series for each county from a mapping of day offsets to ``y``."""
    rows = [
        (county, day(n), float(y))
        for county, values in values_by_county.items()
        for n, y in values.items()
    ]
    return create_literal_df(spark, rows, "county string, ds date, y double")


def test_daily_series_drops_null_counties_and_has_no_null_sums(spark):
    sales = sales_frame(
        spark,
        {"county_name": "", "sales_dollars": NAN, "invoice_id": None},
        *(
            {"county_name": "A", "sales_dollars": dollars}
            for dollars in (0.1, 0.2, -0.3)
        ),
        {"county_name": "A", "ordered_on": date(2026, 1, 1)},
        {"sales_dollars": 9.0},
    )

    assert collect_sorted_rows(
        series.aggregate_daily_sales(sales), "county", "y", "transactions"
    ) == [("", 0.0, 0), ("A", 0.0, 3)]


def test_calendar_features(spark):
    expected = {
        date(2021, 1, 1): (2021, 1, 1, 4, 1, 53, 0, 1, 0, 1, 0),
        date(2024, 2, 29): (2024, 2, 29, 3, 60, 9, 0, 0, 1, 0, 0),
        date(2024, 3, 31): (2024, 3, 31, 6, 91, 13, 1, 0, 1, 0, 1),
        date(2024, 12, 30): (2024, 12, 30, 0, 365, 1, 0, 0, 0, 0, 0),
    }
    dates_df = create_literal_df(spark, [(ds,) for ds in expected], "ds date")

    assert collect_sorted_rows(dates_df.withColumns(calendar_features("ds"))) == [
        (ds, *features) for ds, features in expected.items()
    ]


def test_history_features_and_label_offset_by_rows_not_days(spark):
    labeled_df = series.with_label(
        series.with_history_features(daily(spark, A={0: 10, 1: 20, 8: 60}, B={1: 5})),
        horizon=1,
    )

    assert_rows_equal(
        labeled_df.select(
            "county", "y", "y_lag_1", "y_rolling_mean_7", "y_rolling_std_7", "target_y"
        ),
        [
            ("A", 10.0, None, 10.0, None, 20.0),
            ("A", 20.0, 10.0, 15.0, 50**0.5, 60.0),
            ("A", 60.0, 20.0, 30.0, 700**0.5, None),
            ("B", 5.0, None, 5.0, None, None),
        ],
    )


def test_supervised_rows_require_more_than_sixty_rows_per_county(spark):
    constant_series = {
        county: dict.fromkeys(range(days), 0.1)
        for county, days in (("A", 60), ("B", 61), ("C", 100))
    }
    by_county = series.build_supervised_rows(daily(spark, **constant_series)).groupBy(
        "county"
    )

    assert collect_sorted_rows(
        by_county.agg(F.count("*"), F.max("y_rolling_std_30"))
    ) == [("B", 1, 0.0), ("C", 40, 0.0)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    values=st.dictionaries(st.integers(0, 60), st.integers(-500, 500), min_size=10),
    today=st.integers(0, 60),
)
def test_history_features_do_not_leak_future_sales(spark, values, today):
    history = daily(
        spark, known={n: y for n, y in values.items() if n <= today}, all=values
    )
    rows = collect_sorted_rows(
        series.with_history_features(history).filter(F.col("ds") <= day(today)),
        "county",
        "ds",
        *HISTORY_FEATURES,
    )

    assert [row[1:] for row in rows if row[0] == "known"] == [
        row[1:] for row in rows if row[0] == "all"
    ]


def test_gaps_are_filled_only_within_each_county_date_range(spark):
    assert collect_sorted_rows(
        series.fill_gaps(daily(spark, A={0: 1, 2: 0}, B={9: 5}))
    ) == [
        ("A", day(0), 1.0, False),
        ("A", day(1), 0.0, True),
        ("A", day(2), 0.0, False),
        ("B", day(9), 5.0, False),
    ]


def test_growth_is_null_when_previous_value_is_missing_or_near_zero(spark):
    growth_df = series.with_growth(daily(spark, A={0: 0.004, 1: -5, 2: 10}), lags=[1])

    assert collect_sorted_rows(growth_df, "ds", "growth_1") == [
        (day(0), None),
        (day(1), None),
        (day(2), -3.0),
    ]


def test_decomposition_recovers_weekly_pattern_from_thirteen_days(spark):
    pattern = [3, -1, 0, 2, -4, 1, -1]
    values = {n: 100 + 2 * n + pattern[n % 7] for n in range(13)}
    components = series.decompose_weekly(
        daily(spark, enough=values, short=dict(list(values.items())[:12]))
    )

    expected = [
        ("enough", day(n), float(pattern[n % 7]), 0.0 if 3 <= n < 10 else None)
        for n in range(13)
    ]
    expected += [("short", day(n), None, None) for n in range(12)]
    assert_rows_equal(
        components.select("county", "ds", "seasonal", "residual"), expected
    )


def test_as_of_join_matches_latest_row_regardless_of_age(spark):
    request_rows = [("A", day(n)) for n in (0, 1, 4, 5, 900)] + [
        ("B", day(5)),
        ("A", None),
    ]
    requests = create_literal_df(spark, request_rows, "county string, start date")
    joined = series.join_as_of(
        requests, "start", daily(spark, A={1: 10, 5: 50}), last_day=day(30)
    )

    y_by_request = {
        (county, start): y
        for county, start, y in collect_sorted_rows(joined, "county", "start", "y")
    }
    assert [y_by_request[request] for request in request_rows] == [
        None,
        10.0,
        10.0,
        50.0,
        50.0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("offsets", "cutoff"),
    [
        ([0, 1, 2, 10], day(5)),
        ([0, 0, 0, 0, 0, 9], day(0)),
        ([0, 0, 0, 0, 5], day(1)),
        ([], None),
    ],
)
def test_cutoff_is_interpolated_quantile_over_rows(spark, offsets, cutoff):
    assert (
        splits.find_cutoff(
            create_literal_df(spark, [(day(n),) for n in offsets], "ds date")
        )
        == cutoff
    )


def test_approximate_cutoff_is_date_at_expected_rank(spark):
    dates_df = spark.range(20_000).select(
        F.date_add(F.lit(day(0)), (F.col("id") % 500).cast("int")).alias("ds")
    )

    ((total_count, cutoff, train_count, validation_count),) = collect_sorted_rows(
        splits.approximate_split(dates_df)
    )
    assert cutoff in (day(399), day(400))
    assert (total_count, train_count, validation_count) == (
        20_000,
        40 * ((cutoff - day(0)).days + 1),
        20_000 - train_count,
    )


def test_folds_handle_fewer_days_than_blocks(spark):
    blocks_df = splits.with_time_blocks(
        daily(spark, A={0: 1, 5: 1, 6: 1}, B={5: 1}), folds=5
    )

    assert collect_sorted_rows(blocks_df, "ds", "block") == [
        (day(0), 0),
        (day(5), 2),
        (day(5), 2),
        (day(6), 4),
    ]
    assert collect_sorted_rows(
        splits.only(splits.build_expanding_folds(blocks_df, 5), "test"), "fold"
    ) == [(2,), (2,), (4,)]


def test_vocabulary_sorts_by_code_point_and_maps_unseen_values_to_null(spark):
    def make_text_df(*texts):
        return create_literal_df(spark, [(text,) for text in texts], "text string")

    vocabulary = encoding.fit_vocabulary(
        make_text_df("b", "🍾", "B", "", "Ａ", None, "b"), F.col("text")
    )
    encoded_df = encoding.with_slot(
        make_text_df("", "B", "b", "Ａ", "🍾", "new", None),
        F.col("text"),
        vocabulary,
        "slot",
    )

    assert dict(collect_sorted_rows(encoded_df)) == {
        "": 0,
        "B": 1,
        "b": 2,
        "Ａ": 3,
        "🍾": 4,
        "new": None,
        None: None,
    }


def test_line_features_handle_missing_values(spark, tmp_path):
    lines = sales_frame(
        spark,
        {
            "category_name": "GIN",
            "sales_liters": 30.0,
            "sales_bottles": 51.0,
            "sales_dollars": 0.0,
        },
        {"sales_liters": 31.0, "sales_bottles": NAN, "sales_dollars": -1.0},
    )

    assert collect_sorted_rows(
        line_derived_features(
            spark, write_input_tables(tmp_path, invoice_lines=lines), category="GIN"
        )
    ) == [
        (1, 30.0, 51.0, 900.0, 2601.0, 0, 1, 0.0, 0.0),
        (2, 0.0, None, 961.0, None, 1, 0, None, None),
    ]
