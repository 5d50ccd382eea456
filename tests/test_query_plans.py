"""Tests for the query plan properties that determine whether a job scales."""

import re

import pytest

from salescast.operators import marts
from salescast.plans import audits, features, loads, maintenance, serving
from salescast.sources.inputs import read_invoice_lines, read_population


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_training_table_pushes_down_date_filter_reads_six_columns_and_shuffles_twice(
    spark, small_data_dir, plan_of
):
    plan = plan_of(features.supervised_frame_same_day(spark, small_data_dir))

    assert "GreaterThanOrEqual(ordered_on,2024-01-01)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert count_shuffles(plan) == 2 and plan.count("Window [") == 1


def test_renaming_warehouse_columns_preserves_predicate_pushdown(
    spark, small_data_dir, plan_of
):
    assert "LessThan(date,2026-01-01)" in plan_of(
        features.daily_county_series(spark, small_data_dir)
    )


@pytest.mark.parametrize(
    "job", [features.calendar_day_features, features.seasonal_decomposition]
)
def test_gap_filling_reuses_county_partitioning(spark, small_data_dir, plan_of, job):
    assert count_shuffles(plan_of(job(spark, small_data_dir))) == 2


def test_county_mart_aggregates_before_join_and_broadcasts_only_below_threshold(
    spark, small_data_dir, plan_of, set_conf
):
    sales = read_invoice_lines(spark, small_data_dir)
    population = read_population(spark, small_data_dir)

    plan = plan_of(marts.county_sales(sales, population))
    assert re.search(r"BroadcastHashJoin.*partial_sum.*invoice_lines", plan, re.DOTALL)

    set_conf("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in plan_of(marts.county_sales(sales, population))


def test_top_products_are_limited_before_shuffle(spark, small_data_dir, plan_of):
    plan = plan_of(
        marts.get_top_products(read_invoice_lines(spark, small_data_dir), 10)
    )

    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        audits.source_reconciliation,
        audits.approx_distinct_profile,
        serving.payload_validation,
    ],
)
def test_single_pass_jobs_shuffle_once_and_use_no_python_udfs(
    spark, small_data_dir, plan_of, job
):
    plan = plan_of(job(spark, small_data_dir))

    assert count_shuffles(plan) == 1 and "Python" not in plan
    assert plan.count("from_json") <= 1


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (features.county_statistics, 3),
    ],
)
def test_split_jobs_prune_unused_columns(
    spark, small_data_dir, written_plans, job, columns
):
    job(spark, small_data_dir)
    (plan,) = written_plans

    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == columns


def test_reload_scans_text_once_and_does_not_shuffle_before_deduplication(
    spark, small_data_dir, store, request
):
    csv_dir = loads.SALES_CSV.restore(spark, small_data_dir)
    plans = request.getfixturevalue("written_plans")
    with store.transaction() as txn:
        loads.reload(txn, loads.SALES_CSV, csv_dir)
    (staging_plan,), (table_plan,) = (
        [plan for plan in plans if marker in plan]
        for marker in ("FileScan text", "REBALANCE")
    )

    assert count_shuffles(staging_plan) == 0
    assert re.findall(r"\bExchange hashpartitioning\((\w+)", table_plan) == [
        "period",
        "invoice_id",
    ]
    assert "FileScan parquet [part" in table_plan and not re.search(
        r"FileScan parquet \[[^]]*invoice_id", table_plan
    )


def test_upsert_scans_source_once(spark, small_data_dir, written_plans):
    maintenance.warehouse_ingest_upsert(spark, small_data_dir)

    assert "".join(written_plans).count("warehouse_lines.parquet") == 1
