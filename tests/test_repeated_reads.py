"""Tests that jobs avoid redundant scans. All test data, including the invalid records, is synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators import merging
from salescast.operators.csv_checks import check_files, validate_headers
from salescast.plans import loads, maintenance, warehouse
from salescast.runtime import create_literal_df, materialize
from salescast.schemas import SALES_COLUMNS, SALES_FIELDS, Field
from salescast.sources.csv_files import read_records
from salescast.sources.inputs import input_path
from salescast.tables import SALES, SALES_ARCHIVE
from tests.support import (
    write_input_tables,
    collect_sorted_rows,
    sales_frame,
    sales_record,
    write_csv_file,
)

LINE_COUNT = 3000


def wide_sales_frame(spark, first: int = 0) -> DataFrame:
    """Return wide sales rows with unique invoice IDs, spread over three months."""
    lines = spark.range(first, first + LINE_COUNT).selectExpr(
        "id",
        "string(id) AS invoice_id",
        "make_date(2024, int(1 + id % 3), 1) AS ordered_on",
        "'1' AS store_no",
        "sha2(string(id), 512) AS store_name",
    )
    return lines.unionByName(sales_frame(spark), allowMissingColumns=True)


def attach(store, data_dir, lines: DataFrame) -> None:
    with store.transaction() as txn:
        txn.attach(
            SALES,
            input_path(
                write_input_tables(data_dir, invoice_lines=lines), "invoice_lines"
            ),
        )


def test_upsert_reads_only_matches_needed_by_each_join(spark, store, tmp_path, cost_of):
    attach(store, tmp_path, wide_sales_frame(spark))
    with store.transaction(bulk=True) as txn:
        cost = cost_of(
            lambda: maintenance.upsert_lines(txn, wide_sales_frame(spark, first=100))
        )

    assert store.read(SALES).count() == LINE_COUNT + 100
    assert LINE_COUNT < cost.rows_read < 12 * LINE_COUNT


def test_replaced_lines_are_filtered_before_shuffle(spark, set_conf, cost_of):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    existing_df = materialize(wide_sales_frame(spark))
    matches = materialize(
        merging.match_invoices(
            existing_df, wide_sales_frame(spark, first=10), F.expr(SALES.period)
        )
    )
    retained_df = merging.kept_lines(existing_df, matches)

    assert 0 < cost_of(retained_df.toArrow).bytes_shuffled < 10 * LINE_COUNT
    assert collect_sorted_rows(retained_df, "id") == [(n,) for n in range(10)]


@pytest.mark.parametrize("new_invoices", [0, 4], ids=["mostly kept", "mostly incoming"])
def test_upsert_retains_and_counts_null_ids_duplicates_and_unaffected_months(
    spark, store, tmp_path, new_invoices
):
    def make_lines(*invoices):
        return sales_frame(
            spark,
            *(
                {"invoice_id": invoice_id, "ordered_on": date(2024, month, 1)}
                for invoice_id, month in invoices
            ),
        )

    attach(
        store,
        tmp_path,
        make_lines(
            (None, 1),
            (None, 1),
            ("", 1),
            ("LONG", 1),
            ("LONG", 2),
            ("BOTH", 1),
            ("BOTH", 1),
        ),
    )
    inserts = [(f"NEW-{n}", 3) for n in range(new_invoices)]
    with store.transaction(bulk=True) as txn:
        report = maintenance.upsert_lines(
            txn,
            make_lines(
                (None, 1), ("BOTH", 3), ("BOTH", 3), ("BOTH", 1), *inserts, *inserts
            ),
        )

    assert report.counts == {
        "kept": 5,
        "replaced": 2,
        "inserted": new_invoices,
        "refused": 1,
    }
    assert collect_sorted_rows(report.rows, "outcome", "invoice_id") == [
        *(("inserted", invoice_id) for invoice_id, _ in inserts),
        *(("kept", invoice_id) for invoice_id in (None, None, "", "LONG", "LONG")),
        *[("replaced", "BOTH")] * 2,
    ]


@pytest.mark.parametrize("stored", [0, 2])
def test_upsert_of_empty_batch_is_noop(spark, store, tmp_path, stored):
    attach(store, tmp_path, sales_frame(spark, *[{}] * stored))
    with store.transaction(bulk=True) as txn:
        report = maintenance.upsert_lines(txn, sales_frame(spark))

    assert report.counts == {"kept": stored, "replaced": 0, "inserted": 0, "refused": 0}
    assert collect_sorted_rows(report.rows, "outcome") == [("kept",)] * stored


@pytest.mark.parametrize(
    "name", ["ONE LINE", '"TWO\nLINES"'], ids=["plain", "with a line break"]
)
def test_file_validation_scans_lines_four_times(spark, tmp_path, cost_of, name):
    records = [sales_record(store_name=name), *[sales_record()] * LINE_COUNT]
    csv_dir = write_csv_file(tmp_path / "sales.csv", SALES_COLUMNS, *records)
    results = []
    cost = cost_of(
        lambda: results.append(check_files(read_records(spark, csv_dir), SALES_FIELDS))
    )

    assert collect_sorted_rows(results[0].verdicts, "outcome", "record_count") == [
        ("loaded", LINE_COUNT + 1)
    ]
    assert cost.rows_read // LINE_COUNT == 4


def test_edge_partition_is_pruned_when_scanning_regular_lines(spark, tmp_path, capsys):
    csv_dir = write_csv_file(tmp_path / "sales.csv", ["code"], '"two\nlines"', "one")
    read_records(spark, csv_dir).explain()

    assert re.search(r"PartitionFilters: \[[^]]*NOT is_edge", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("others", "their_headers"),
    [
        ([], []),
        ([(None, 0, "code"), (None, 1, "1")], []),
        ([("b", 0, None), ("b", 1, "code")], [("b", 0, 1, False)]),
        ([("b", 0, "code"), ("b", None, "1")], [("b", 0, 1, True)]),
        ([("b", None, "code")], []),
        ([("b", -1, "code"), ("b", 0, "1")], [("b", -1, 1, True)]),
        ([("b", 0, "code"), ("b", 0, "code")], [("b", 0, 1, True)] * 2),
    ],
    ids=[
        "usual",
        "no name",
        "no header",
        "one unnumbered",
        "all unnumbered",
        "from below 0",
        "header twice",
    ],
)
def test_header_is_lowest_numbered_record_in_each_file(spark, others, their_headers):
    rows = [("a", 0, "code"), ("a", 1, None), ("a", 2, ""), *others]
    records = create_literal_df(
        spark, rows, "file_name string, record_no bigint, record_text string"
    )
    headers = collect_sorted_rows(
        validate_headers(records, [Field("code")]),
        "file_name",
        "header_no",
        "record_count",
        "is_valid",
    )

    assert headers == [("a", 0, 2, True), *their_headers]


@pytest.mark.parametrize("load", [loads.bulk_load, loads.reload])
def test_empty_file_loads_no_rows(store, tmp_path, load):
    (tmp_path / "empty.csv").touch()
    with store.transaction() as txn:
        report = load(txn, loads.SALES_CSV, str(tmp_path / "empty.csv"))

    assert (report.accepted_files, report.rejected_files, report.rows_written) == (
        0,
        0,
        0,
    )


def test_sources_changed_detects_added_removed_and_resized_files(spark, store):
    def make_listing(*files):
        return create_literal_df(
            spark,
            [(path, None, size) for path, size in files],
            warehouse.LOADED_FILES.schema,
        )

    def has_changed(*files):
        return warehouse._sources_changed(store.snapshot(), make_listing(*files))

    store.replace(warehouse.LOADED_FILES, make_listing(("a", 1), ("b", 2)))

    assert not has_changed(("b", 2), ("a", 1), ("a", 1))
    assert (
        has_changed(("a", 1), ("b", 2), ("c", 3))
        and has_changed(("a", 1))
        and has_changed(("a", 1), ("b", 3))
    )


def test_bulk_archiving_groups_attached_lines_once_without_regrouping_stored_months(
    spark, store, tmp_path, cost_of
):
    attach(store, tmp_path, wide_sales_frame(spark))
    with store.transaction(bulk=True) as txn:
        attached_cost = cost_of(lambda: maintenance.archive_old_months(txn, 2))
        stored_cost = cost_of(lambda: maintenance.archive_old_months(txn, 1))

    assert (txn.periods(SALES_ARCHIVE), txn.periods(SALES)) == (
        [202401, 202402],
        [202403],
    )
    assert (attached_cost.rows_read, stored_cost.rows_read) == (
        3 * LINE_COUNT,
        LINE_COUNT // 3,
    )


def test_bulk_archiving_moves_attached_and_appended_lines_unchanged(
    spark, store, tmp_path, stop_before_publishing
):
    def archive():
        with store.transaction(bulk=True) as txn:
            return maintenance.archive_old_months(txn, 1)

    lines = [
        {"id": 7, "invoice_id": None, "ordered_on": date(2024, month, 1)}
        for month in (1, 1, 2, 4, 4)
    ]
    attach(store, tmp_path, sales_frame(spark, *lines))
    with store.transaction() as txn:
        txn.append(
            SALES,
            sales_frame(
                spark, *({"ordered_on": date(2024, month, 2)} for month in (2, 3, 4))
            ).drop("id"),
        )
    expired, recent = (
        collect_sorted_rows(store.read(SALES).filter(f"month(ordered_on) {op} 4"))
        for op in ("<", "=")
    )
    stop_before_publishing(archive, SALES_ARCHIVE.name)

    assert (archive(), archive()) == (5, 0)
    assert (
        collect_sorted_rows(store.read(SALES_ARCHIVE)),
        collect_sorted_rows(store.read(SALES)),
    ) == (expired, recent)
