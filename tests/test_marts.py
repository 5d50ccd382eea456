import pytest
from pyspark.sql import functions as F

from salescast.operators import marts, population
from salescast.operators.ordering import with_row_numbers
from salescast.plans import marts_sql
from salescast.plans.marts import approx_price_quantiles, marts_in_report_order
from salescast.tables import COUNTY_PRICES
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    population_frame,
    collect_sorted_rows,
    run_sql,
    sales_frame,
)


@pytest.fixture
def thirty_dollars(spark):
    return sales_frame(
        spark,
        *(
            {"county_fips_code": "001", "sales_dollars": d}
            for d in (10.0, 20.0, NAN, INF, None)
        ),
    )


@pytest.mark.parametrize(
    ("estimates", "totals", "finding"),
    [
        (
            [{"estimate": 500}, {"estimate": 90, "geography_type": "City"}],
            [(30.0, 500)],
            "ok",
        ),
        (
            [{"estimate": 90, "geography_type": "county"}, {"estimate_year": 2023}],
            [(30.0, None)],
            "unmatched",
        ),
        ([{"estimate": 500}, {"estimate": 500}], [(60.0, 500)], "multiplied"),
        (
            [{"estimate": 500}, {"estimate": None}],
            [(30.0, None), (30.0, 500)],
            "conflicting",
        ),
    ],
)
def test_county_sales_counts_each_sale_once_per_matching_estimate(
    spark, thirty_dollars, estimates, totals, finding
):
    population_df = population_frame(spark, *estimates)

    assert_rows_equal(
        marts.county_sales(thirty_dollars, population_df).select(
            "total_sales", "county_population"
        ),
        totals,
    )
    assert collect_sorted_rows(
        population.audit_population_join(thirty_dollars, population_df), "finding"
    ) == [(finding,)]


def test_one_estimate_uses_last_loaded_current_estimate(spark, thirty_dollars):
    current = {"is_current_annual_est": True}
    population_df = population_frame(
        spark,
        {"estimate": 5, **current},
        {"estimate": 10, **current},
        current,
        {"estimate": 99},
    )

    county_sales = marts.county_sales(thirty_dollars, population_df, one_estimate=True)
    assert collect_sorted_rows(county_sales, "total_sales", "county_population") == [
        (30.0, 10)
    ]
    assert collect_sorted_rows(
        population.sales_per_capita(thirty_dollars, population_df), "sales_per_capita"
    ) == [(3.0,)]


def test_population_trends_handle_missing_years_and_division_by_zero(spark):
    estimates_by_year = {2020: 0, 2021: 100, 2022: 110, 2024: 120}
    population_df = population_frame(
        spark,
        *(
            {"estimate_year": year, "estimate": estimate}
            for year, estimate in estimates_by_year.items()
        ),
    )

    trends = population.compute_yearly_trends(population_df).select(
        "year", "yearly_change", "growth_rate"
    )
    assert_rows_equal(
        trends,
        [(2020, None, None), (2021, 100, None), (2022, 10, 0.1), (2024, None, None)],
    )


def test_store_sales_groups_by_name_unless_keyed_by_store_no(spark):
    sales = sales_frame(
        spark,
        {"store_no": "1", "sales_dollars": 10.0},
        {"store_no": "01", "sales_dollars": 20.0},
        {"store_no": "2", "store_name": "Corner Shop", "sales_dollars": NAN},
    )

    assert collect_sorted_rows(marts.store_sales(sales), "store", "total_sales") == [
        ("CORNER SHOP", 30.0),
        ("Corner Shop", None),
    ]
    assert marts.store_sales(sales, "store_no").count() == 3


def test_county_prices_are_unweighted_mean_of_lines_with_positive_volume(spark):
    amounts_by_category = {
        "GIN": [
            (10.0, 1.0),
            (60.0, 3.0),
            (5.0, 0.0),
            (-10.0, -1.0),
            (7.0, None),
            (7.0, NAN),
            (7.0, INF),
            (NAN, 1.0),
        ],
        "RUM": [(None, 1.0)],
        "RYE": [(5.0, 0.0)],
    }
    sales = sales_frame(
        spark,
        *(
            {
                "category_name": category,
                "sales_dollars": dollars,
                "sales_liters": liters,
            }
            for category, amounts in amounts_by_category.items()
            for dollars, liters in amounts
        ),
    )

    assert collect_sorted_rows(
        marts.county_prices(sales), "category", "average_price_per_liter"
    ) == [("GIN", 15.0), ("RUM", None)]


def test_incremental_price_merge_matches_full_rebuild(spark, store):
    def make_lines(**dollars_by_category):
        return [
            {"category_name": category, "sales_dollars": dollars, "sales_liters": 1.0}
            for category, amounts in dollars_by_category.items()
            for dollars in amounts
        ]

    existing_lines = make_lines(
        GIN=[1.0, 2.0, 3.0, NAN], RUM=[None], RYE=[0.1] * 3, SAKE=[None]
    )
    new_lines = make_lines(GIN=[10.0], RUM=[4.0], SAKE=[INF], PORT=[5.0])
    store.replace(
        COUNTY_PRICES, marts.county_prices(sales_frame(spark, *existing_lines))
    )

    rebuilt = marts.county_prices(sales_frame(spark, *existing_lines, *new_lines))
    merged = marts.merge_price_averages(
        store.read(COUNTY_PRICES), marts.county_prices(sales_frame(spark, *new_lines))
    )
    assert_rows_equal(merged.select(rebuilt.columns), rebuilt)


def test_products_tied_after_rounding_to_cents_share_rank(spark):
    amounts = [
        ("A", 0.1),
        ("A", 0.2),
        ("B", 0.3),
        (None, 1.005),
        ("C", 0.29),
        ("D", NAN),
    ]
    sales = sales_frame(
        spark,
        *(
            {"im_desc": product, "sales_dollars": dollars}
            for product, dollars in amounts
        ),
    )

    top_products = marts.get_top_products(sales, top=2)
    assert collect_sorted_rows(
        top_products, "product", "total_sales", "sales_rank"
    ) == [(None, 1.01, 1), ("A", 0.3, 2), ("B", 0.3, 2)]


def test_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 11)
    )

    numbered_rows = collect_sorted_rows(
        with_row_numbers(df, ["key", "id"], "row_no"), "key", "id", "row_no"
    )
    assert [row_no for _, _, row_no in numbered_rows] == list(range(1, 3001))


def test_reports_contain_mart_rows_in_sort_order(spark, data_dir):
    reports = marts_in_report_order(spark, data_dir)
    assert_matches_sql(reports.drop("row_no"), marts_sql.COMBINED_MARTS, data_dir)

    def sort_key(row):
        amount_key = (row.amount is not None, -(row.amount or 0))
        item_key = (row.item is None, row.item or "")
        tiebreaker = item_key if row.mart == "county_prices" else amount_key
        return row.place is None, row.place or "", row.year, row.month or 0, tiebreaker

    for mart in ("county_sales", "store_sales", "county_prices"):
        rows = reports.filter(F.col("mart") == mart).orderBy("row_no").collect()
        assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=sort_key)


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir
):
    groups = run_sql(
        """SELECT county_name, year(ordered_on), category_name, list_sort(list(sales_dollars / sales_liters))
           FROM invoice_lines WHERE isfinite(sales_dollars) AND isfinite(sales_liters) AND sales_liters > 0
           GROUP BY ALL""",
        data_dir,
    )
    estimated = collect_sorted_rows(approx_price_quantiles(spark, data_dir))

    for (*key, prices), (*estimated_key, count, p10, p50, p90) in zip(
        collect_sorted_rows(groups), estimated, strict=True
    ):
        assert (estimated_key, count) == (key, len(prices))
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
