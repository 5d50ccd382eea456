from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salescast.functions.dates import DateRange
from salescast.operators import profiling
from salescast.operators.conform import as_sales_columns, nullify_non_finite
from salescast.operators.sampling import sample_lines, sample_invoices
from salescast.plans.audits import approx_distinct_profile
from salescast.plans.extracts import development_sample
from salescast.sources.databases import jdbc_partition_options, read_external_lines
from salescast.sources.inputs import read_invoice_lines
from tests.support import (
    NAN,
    assert_rows_equal,
    day,
    collect_sorted_rows,
    run_sql,
    sales_frame,
    warehouse_frame,
)


def test_duplicates_must_match_on_all_data_columns(spark):
    amounts = [("A", 5.0), ("A", 5.0), ("A", 5.0), ("A", 6.0), ("B", NAN), ("B", None)]
    sales = sales_frame(
        spark,
        *(
            {"invoice_id": invoice, "sales_dollars": dollars}
            for invoice, dollars in amounts
        )
    )

    assert collect_sorted_rows(profiling.count_monthly_duplicates(sales)) == [
        (2024, 1, 6, 3, 3, 10.0, 1)
    ]


def test_line_is_late_only_when_load_delay_exceeds_threshold(spark):
    loads = [
        (datetime(2024, 1, 4, 23, 59), 1.0),
        (datetime(2024, 1, 5), 2.0),
        (datetime(2024, 1, 9), NAN),
        (None, 8.0),
    ]
    sales = sales_frame(
        spark,
        *(
            {"created_at": loaded_at, "sales_dollars": dollars}
            for loaded_at, dollars in loads
        )
    )

    assert collect_sorted_rows(profiling.compute_load_delays(sales, usual_days=3)) == [
        (2024, 1, 4, 1, 2, 2.0, 5.0, 8)
    ]


def test_date_range_months_treats_end_date_as_exclusive():
    assert DateRange(date(2023, 11, 30), date(2024, 2, 1)).months() == [
        202311,
        202312,
        202401,
    ]


def test_reconciliation_reports_first_applicable_finding(spark):
    def make_sales(*amounts):
        return sales_frame(
            spark,
            *(
                {"invoice_id": invoice, "sales_dollars": dollars}
                for invoice, dollars in amounts
            )
        )

    base = make_sales(
        ("mine", NAN), ("twice", 1.0), ("twice", 1.0), ("dearer", 1.0), ("close", 1.0)
    )
    warehouse = make_sales(
        ("theirs", 1.0), ("twice", 9.0), ("dearer", 1.01), ("close", 1.004), (None, 1.0)
    )

    assert dict(
        collect_sorted_rows(
            profiling.reconcile(base, warehouse), "invoice_id", "finding"
        )
    ) == {
        "mine": "base_only",
        "theirs": "warehouse_only",
        "twice": "count_differs",
        "dearer": "dollars_differ",
    }


def test_profiles_empty_table(spark):
    assert collect_sorted_rows(
        profiling.profile_table(sales_frame(spark), "ordered_on", "county_name")
    ) == [(0, 23, None, None, 0, 0, 0)]


def test_approx_distinct_counts_include_empty_strings_but_not_nulls(spark):
    sales = sales_frame(
        spark, {"county_name": "A", "im_desc": ""}, {"county_name": "B"}
    )

    assert collect_sorted_rows(
        profiling.sketch_distinct_counts(sales), "county", "products"
    ) == [("A", 1), ("B", 0)]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        """SELECT county_name, year(ordered_on), count(*), count(DISTINCT invoice_id), count(DISTINCT store_no),
                  count(DISTINCT im_desc)
           FROM invoice_lines GROUP BY ALL""",
        data_dir,
    )
    for estimated, expected in zip(
        collect_sorted_rows(approx_distinct_profile(spark, data_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_development_sample_keeps_complete_invoices_at_expected_rate(spark, data_dir):
    sales = read_invoice_lines(spark, data_dir)
    sample = development_sample(spark, data_dir)
    expected_lines = sales.join(sample, "invoice_id", "left_semi").select(
        sample.columns
    )
    assert_rows_equal(sample, nullify_non_finite(expected_lines))

    def count_invoices_by_county(lines):
        return Counter(
            county
            for county, _ in set(
                collect_sorted_rows(lines, "county_name", "invoice_id")
            )
        )

    sampled_counts = count_invoices_by_county(sample)
    for county, total in count_invoices_by_county(sales).items():
        assert abs(sampled_counts[county] - total / 10) <= 1.5 * total**0.5 + 3


def test_sampling_is_independent_of_row_order_and_other_rows(spark):
    sales = sales_frame(spark, *[{}] * 200)
    in_first_half = F.col("id") <= 100
    sample = sample_invoices(sales, 0.3, seed=7)

    assert_rows_equal(
        sample_invoices(sales.filter(in_first_half).repartition(3), 0.3, seed=7),
        sample.filter(in_first_half),
    )
    assert collect_sorted_rows(
        sample_invoices(sales, 0.3, seed=8)
    ) != collect_sorted_rows(sample)
    assert (
        collect_sorted_rows(sample_lines(sales.repartition(3), 4))
        == collect_sorted_rows(sample_lines(sales, 9))[:4]
    )


def test_error_lists_missing_source_columns(spark):
    with pytest.raises(ValueError, match="county, sale_dollars"):
        as_sales_columns(warehouse_frame(spark, {}).drop("sale_dollars", "county"))


def test_external_read_renames_columns_and_filters_to_half_open_date_range(
    spark, tmp_path
):
    warehouse_frame(spark, {"ALDER": [1, 2, 3, 4]}).write.orc(str(tmp_path / "lines"))

    lines = read_external_lines(
        spark, "orc", {"path": str(tmp_path / "lines")}, DateRange(day(1), day(3))
    )
    assert collect_sorted_rows(lines, "county_name", "sales_dollars") == [
        ("ALDER", 2.0),
        ("ALDER", 3.0),
    ]


def test_jdbc_partition_bounds_match_date_range():
    options = jdbc_partition_options(DateRange(date(2024, 1, 1), date(2025, 1, 1)))

    assert [
        options[name] for name in ("partitionColumn", "lowerBound", "upperBound")
    ] == [
        "ordered_on",
        "2024-01-01",
        "2025-01-01",
    ]
