"""Check that bulk changes to the sales table avoid shuffles and large sorts of full rows."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from salescast.plans import compaction, maintenance
from salescast.tables import SALES
from tests.support import collect_sorted_rows, sales_frame


@pytest.mark.parametrize(
    "bucketed_invoice_lines", [1000, 1], ids=["in buckets", "with a huge invoice"]
)
def test_upsert_shuffles_incoming_lines_only_for_skewed_invoices(
    spark, store, set_conf, monkeypatch, request, bucketed_invoice_lines
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(maintenance, "_BUCKETED_INVOICE_LINES", bucketed_invoice_lines)
    store.replace(SALES, sales_frame(spark, *[{"county_fips_code": "001"}] * 3))
    incoming = sales_frame(
        spark, *({"invoice_id": f"INV-{n}"} for n in (2, 3, 3, 4, 5, 5))
    )
    plans = request.getfixturevalue("written_plans")
    with store.transaction(bulk=True) as txn:
        merged = maintenance.upsert_lines(txn, incoming).rows

    assert collect_sorted_rows(merged, "invoice_id", "county_fips_code", "outcome") == [
        ("INV-1", "001", "kept"),
        ("INV-2", "001", "replaced"),
        ("INV-3", "001", "replaced"),
        ("INV-4", None, "inserted"),
        ("INV-5", None, "inserted"),
    ]
    join_plans = "".join(plan for plan in plans if "ShuffledHashJoin" in plan)
    assert join_plans.count("Bucketed: true") == (
        4 if bucketed_invoice_lines > 1 else 0
    )
    assert (
        "REBALANCE" not in "".join(plans)
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )


def test_bulk_archiving_writes_one_sorted_file_per_month_without_shuffle(
    spark, store, request, monkeypatch
):
    monkeypatch.setattr("salescast.sources.store._MIN_BULK_TASK_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    sales_rows = [
        {"ordered_on": date(2024, month, day)}
        for day in (9, 3, 6)
        for month in (1, 2, 3)
    ]
    store.replace(SALES, sales_frame(spark, *sales_rows))
    expired = collect_sorted_rows(store.read(SALES).filter("month(ordered_on) < 3"))
    plans = request.getfixturevalue("written_plans")
    with store.transaction(bulk=True) as txn:
        maintenance.archive_old_months(txn, 1)
    archive = store.read(maintenance.SALES_ARCHIVE)
    days = [
        [row.ordered_on.day for row in spark.read.parquet(file).collect()]
        for file in archive.inputFiles()
    ]

    assert (
        "Exchange" not in "".join(plans)
        and collect_sorted_rows(archive) == expired
        and days == [[3, 6, 9]] * 2
    )
    assert len({re.search(r"part-\d+", file)[0] for file in archive.inputFiles()}) == 2


def test_compaction_uses_one_task_per_output_file(spark, store):
    lines = sales_frame(
        spark, *({"ordered_on": date(2024, month, 1)} for month in range(1, 13))
    ).drop("id")
    with store.transaction() as txn:
        txn.append(SALES, lines)
        txn.append(SALES, lines)
    compaction.compact(store, SALES)
    task_id = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)

    assert (
        collect_sorted_rows(store.read(SALES).groupBy(task_id).count(), "count")
        == [(2,)] * 12
    )
