"""Data skew tests: one hot key holds a third of the rows, and no single task may process all of them.

Broadcast joins are disabled and Spark's size thresholds are scaled down, so these small inputs get the same query
plans as large ones.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.models import seasonal
from salescast.operators import encoding, evaluation, merging, series
from salescast.operators.csv_checks import find_rule_violations
from salescast.operators.polls import find_changes
from salescast.plans.serving import with_outlook
from salescast.runtime import materialize
from salescast.schemas import Field
from salescast.tables import SALES
from tests.support import day, sales_frame

ROW_COUNT = 24_000


@pytest.fixture(autouse=True)
def plans_of_huge_inputs(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.files.minPartitionNum", 8)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    # With only eight partitions, a third of the rows is not enough to exceed the default skew factor of five.
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)


@pytest.fixture(scope="module")
def lines(spark):
    """Return distinct invoice lines, a third of which share the same ``key``, invoice ID, county and order date."""
    keys_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "int(if(id % 3 = 0, 0, 1 + id % 700)) AS key"
    )
    lines_df = keys_df.selectExpr(
        "*",
        "string(key) AS invoice_id",
        "string(key % 50) AS county_name",
        "date_add(DATE '2024-01-01', key) AS ordered_on",
        "double(id) AS sales_dollars",
    )
    return materialize(
        lines_df.unionByName(sales_frame(spark), allowMissingColumns=True)
    )


@pytest.fixture(scope="module")
def requests(lines):
    return lines.selectExpr(
        "id AS request_id", "county_name AS county", "ordered_on AS start_date"
    )


def assert_balanced_partitions(df: DataFrame) -> None:
    """Assert that the row count is unchanged and every partition holds less than a quarter of the rows."""
    partition_counts = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )

    assert (
        partition_counts.sum() == ROW_COUNT and partition_counts.max() < ROW_COUNT / 4
    )


def test_naive_join_to_aggregate_fails_balance_check(lines):
    with pytest.raises(AssertionError):
        assert_balanced_partitions(lines.join(lines.groupBy("key").count(), "key"))


def test_join_with_actuals_handles_skewed_county_and_date(lines, requests):
    forecasts = requests.selectExpr(
        "county", "start_date AS ds", "double(request_id) AS yhat"
    )

    assert_balanced_partitions(evaluation.join_with_actuals(forecasts, lines))


def test_enrich_scores_handles_skewed_line_id(lines):
    scores = lines.selectExpr(
        "bigint(key) AS line_id", "sales_dollars AS predicted_sales_dollars"
    )

    assert_balanced_partitions(evaluation.enrich_scores(scores, lines))


def test_encoding_handles_skewed_category(lines):
    vocabulary = materialize(encoding.fit_vocabulary(lines, F.col("invoice_id")))

    assert_balanced_partitions(
        encoding.with_slot(lines, F.col("invoice_id"), vocabulary, "slot")
    )


def test_upsert_handles_skewed_invoice_id(lines):
    matches = materialize(merging.match_invoices(lines, lines, F.expr(SALES.period)))

    assert_balanced_partitions(merging.build_upsert_rows(lines, matches))


def test_as_of_join_handles_skewed_requests(lines, requests):
    assert_balanced_partitions(
        series.join_as_of(
            requests, "start_date", series.aggregate_daily_dollars(lines), day(730)
        )
    )


def test_with_outlook_handles_skewed_requests(lines, requests):
    models = materialize(
        seasonal.fit_counties(
            series.aggregate_daily_dollars(lines), seasonal.Seasonal()
        )
    )

    assert_balanced_partitions(with_outlook(requests, models, days=3))


def test_csv_validation_handles_skewed_file_name(lines):
    # Each synthetic file has a header followed by records that all deliberately exceed the length limit.
    records = lines.selectExpr(
        "invoice_id AS file_name",
        "id + 1 AS record_no",
        "md5(string(id)) AS record_text",
    )
    headers = records.selectExpr(
        "file_name", "0L AS record_no", "'code' AS record_text"
    ).distinct()

    assert_balanced_partitions(
        find_rule_violations(records.union(headers), [Field("code", limit=3)])
    )


def test_change_detection_handles_skewed_file_name(lines):
    polls = lines.selectExpr(
        "invoice_id AS file_name",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 5 MINUTES AS polled_at",
        "polled_at AS modified_at",
        "id AS size_bytes",
    )

    assert_balanced_partitions(find_changes(polls))


def test_write_splits_skewed_month_across_files(lines, store):
    store.replace(SALES, lines.drop("key"))
    rows_by_file = (
        store.read(SALES).groupBy(F.input_file_name()).count().toPandas()["count"]
    )

    assert rows_by_file.sum() == ROW_COUNT and rows_by_file.max() < ROW_COUNT / 4
