"""Warehouse lifecycle tests. All records, including the invalid ones, are synthetic."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from salescast.cli import main
from salescast.operators.marts import store_sales
from salescast.operators.merging import find_new_rows
from salescast.plans import compaction, evaluation, loads, maintenance, warehouse
from salescast.plans.marts import (
    build_marts,
    combine_marts,
    derive_marts,
    read_combined_marts,
)
from salescast.runtime import create_literal_df
from salescast.schemas import LINE_SCORE_FIELDS, POPULATION_COLUMNS, SALES_COLUMNS
from salescast.streaming.csv_ingest import ingest_folder
from salescast.tables import (
    COUNTY_SALES,
    MARTS,
    POPULATION,
    PREDICTIONS,
    SALES,
    SALES_ARCHIVE,
    STORE_SALES,
    all_sales,
)
from tests.support import (
    NAN,
    assert_rows_equal,
    write_input_tables,
    make_frame,
    population_frame,
    collect_sorted_rows,
    sales_frame,
    sales_record,
    write_csv_file,
)

COUNTY_ESTIMATE = "E-1,001,,001,,County,Alder County,,2024,500,,,,,,,,,t"


def test_set_up_then_refresh(spark, store, tmp_path, stop_before_publishing):
    sale = sales_record(county_fips_code="001", sales_dollars="10")
    sales_dir = write_csv_file(
        tmp_path / "sales" / "first.csv", SALES_COLUMNS, sale, sale
    )
    population_dir = write_csv_file(
        tmp_path / "population" / "all.csv", POPULATION_COLUMNS, COUNTY_ESTIMATE
    )

    def read_county_totals():
        return collect_sorted_rows(
            store.read(COUNTY_SALES), "total_sales", "county_population"
        )

    assert (
        main(
            [
                "set-up",
                "--store",
                str(store.root),
                "--sales",
                sales_dir,
                "--population",
                population_dir,
            ],
            spark,
        )
        == 0
    )
    assert read_county_totals() == [(20.0, 500)]
    assert store.read(PREDICTIONS).isEmpty()
    assert warehouse.set_up(store, sales_dir, population_dir).action == "unchanged"
    assert warehouse.refresh(store, sales_dir, population_dir).action == "unchanged"

    write_csv_file(
        tmp_path / "sales" / "second.csv",
        SALES_COLUMNS,
        sales_record(ordered_on="yesterday"),
    )
    stop_before_publishing(
        lambda: warehouse.refresh(store, sales_dir, population_dir), SALES.name
    )
    assert read_county_totals() == [(20.0, 500)]

    result = warehouse.refresh(store, sales_dir, population_dir)
    report = result.loads["sales"]
    assert (
        report.accepted_files,
        report.rejected_files,
        report.rows_written,
        report.repeats_removed,
    ) == (1, 1, 1, 1)
    assert result.mart_rows == {"county_sales": 1, "store_sales": 1, "county_prices": 0}
    assert read_county_totals() == [(10.0, 500)]
    assert warehouse.refresh(store, sales_dir, population_dir).action == "unchanged"


def test_load_accepts_single_file_source_and_rolls_back_on_record_loss(
    spark, store, tmp_path, monkeypatch
):
    sales_path = tmp_path / "sales [1].csv"
    population_path = tmp_path / "population.csv"
    sale = sales_record(county_fips_code="001", sales_dollars="10")
    write_csv_file(sales_path, SALES_COLUMNS, sale, sale)
    write_csv_file(population_path, POPULATION_COLUMNS, COUNTY_ESTIMATE)

    def run(command):
        exit_code = main(
            [
                command,
                f"--store={store.root}",
                f"--sales={sales_path}",
                f"--population={population_path}",
            ],
            spark,
        )
        return exit_code, collect_sorted_rows(
            store.read(COUNTY_SALES), "total_sales", "county_population"
        )

    def check_files_and_drop_rows(records, fields, original_check=loads.check_files):
        checked_files = original_check(records, fields)
        return replace(checked_files, rows=checked_files.rows.limit(1))

    assert run("set-up") == (0, [(20.0, 500)])
    os.utime(sales_path, (0, 0))
    with monkeypatch.context() as patch:
        patch.setattr(loads, "check_files", check_files_and_drop_rows)
        assert run("refresh") == (1, [(20.0, 500)])
    assert run("refresh") == (0, [(10.0, 500)])


def test_refresh_builds_missing_marts_first_and_never_empties_the_warehouse(
    spark, store, tmp_path
):
    store.replace(SALES, sales_frame(spark, {"sales_dollars": 5.0}))
    store.replace(POPULATION, population_frame(spark))
    sales_dir = write_csv_file(
        tmp_path / "sales" / "wrong.csv", ["invoice_id"], "INV-1"
    )
    population_dir = write_csv_file(
        tmp_path / "population" / "all.csv", POPULATION_COLUMNS, COUNTY_ESTIMATE
    )

    assert warehouse.refresh(store, sales_dir, population_dir).action == "built_marts"
    for load in (warehouse.refresh, warehouse.set_up):
        with pytest.raises(warehouse.UnusableSourceError, match=r"sales.*wrong\.csv"):
            load(store, sales_dir, population_dir)
    assert collect_sorted_rows(store.read(STORE_SALES), "total_sales") == [(5.0,)]
    assert store.read(POPULATION).isEmpty()

    warehouse.drop_derived_tables(store)
    assert not any(map(store.snapshot().exists, (*MARTS, PREDICTIONS)))
    assert store.read(SALES).count() == 1


def test_reload_deduplicates_on_typed_values_and_extra_columns_and_append_adds_only_new_rows(
    store, tmp_path
):
    extended_cols = [*SALES_COLUMNS, "note"]
    write_csv_file(
        tmp_path / "in" / "a.csv",
        SALES_COLUMNS,
        sales_record(pack="12"),
        sales_record(pack="12.0"),
    )
    sales_dir = write_csv_file(
        tmp_path / "in" / "b.csv",
        extended_cols,
        sales_record(extended_cols, pack="12"),
        sales_record(extended_cols, pack="12", note="again"),
    )
    with store.transaction() as txn:
        report = loads.reload(txn, loads.SALES_CSV, sales_dir)
    assert (collect_sorted_rows(report.rows, "pack"), report.repeats_removed) == (
        [(12,), (12,)],
        2,
    )

    write_csv_file(
        tmp_path / "in" / "c.csv",
        SALES_COLUMNS,
        sales_record(pack="6"),
        sales_record(pack="6"),
    )
    with store.transaction() as txn:
        assert collect_sorted_rows(
            loads.append_new_sales(txn, sales_dir).rows, "pack"
        ) == [(6,)]
    assert len(set(collect_sorted_rows(store.read(SALES), "id"))) == 3


def test_upsert_replaces_whole_invoices_and_is_idempotent(spark, store):
    existing_df = sales_frame(
        spark,
        {"invoice_id": "OLD", "sales_dollars": NAN},
        {"invoice_id": "BOTH", "county_fips_code": "001"},
        {"invoice_id": "BOTH", "county_fips_code": "003"},
        {"invoice_id": "UNCODED", "county_fips_code": "005"},
        {"invoice_id": "UNCODED"},
    )
    incoming_df = sales_frame(
        spark,
        {"invoice_id": "BOTH", "sales_dollars": 1.0},
        {"invoice_id": "BOTH", "sales_dollars": 1.0},
        {"invoice_id": "UNCODED", "sales_dollars": 2.0},
        {"invoice_id": "NEW", "sales_dollars": NAN},
        {"invoice_id": "NEW"},
        {"invoice_id": "OLD", "store_no": None, "store_zip_code": "9" * 21},
    )
    store.replace(SALES, existing_df)
    expected = [
        ("BOTH", "003", 1.0),
        ("NEW", None, None),
        ("OLD", None, None),
        ("UNCODED", None, 2.0),
    ]

    for inserted in (1, 0):
        with store.transaction() as txn:
            report = maintenance.upsert_lines(txn, incoming_df)
        assert report.counts == {
            "kept": 1,
            "replaced": 3 - inserted,
            "inserted": inserted,
            "refused": 1,
        }
        assert (
            collect_sorted_rows(
                store.read(SALES), "invoice_id", "county_fips_code", "sales_dollars"
            )
            == expected
        )

    unchanged_id, *new_ids = sorted(
        row_id for (row_id,) in collect_sorted_rows(store.read(SALES), "id")
    )
    assert unchanged_id == 1 and min(new_ids) > 5 and len(set(new_ids)) == 3
    assert collect_sorted_rows(store.read(maintenance.REJECTED_LINES), "faults") == [
        ("store_no:required,store_zip_code:too_long",)
    ]


def test_upsert_rewrites_only_old_and_new_partitions_of_invoice(spark, store):
    def list_partition_files(month):
        return store.snapshot().read(SALES, [month]).inputFiles()

    store.replace(
        SALES,
        sales_frame(
            spark, {"ordered_on": date(2024, 1, 1)}, {"ordered_on": date(2024, 2, 1)}
        ),
    )
    february_files = list_partition_files(202402)
    with store.transaction() as txn:
        report = maintenance.upsert_lines(
            txn, sales_frame(spark, {"ordered_on": date(2024, 3, 1)})
        )

    assert collect_sorted_rows(report.rows, "invoice_id", "outcome") == [
        ("INV-1", "replaced"),
        ("INV-2", "kept"),
    ]
    assert (
        store.snapshot().periods(SALES) == [202402, 202403]
        and list_partition_files(202402) == february_files
    )


def test_marts_stay_in_sync_after_upsert_append_and_ingest(spark, store, tmp_path):
    def make_line(year, dollars):
        measures = {"sales_dollars": dollars, "sales_liters": 1.0}
        return {"ordered_on": date(year, 1, 1), "county_fips_code": "001", **measures}

    def write_sales_csv(name, dollars):
        record = sales_record(
            invoice_id=name,
            county_fips_code="001",
            sales_dollars=dollars,
            sales_liters="1",
        )
        return write_csv_file(tmp_path / name / "lines.csv", SALES_COLUMNS, record)

    with store.transaction() as txn:
        txn.replace(
            SALES, sales_frame(spark, make_line(2022, 1.0), make_line(2024, 2.0))
        )
        txn.replace(POPULATION, population_frame(spark, {"estimate": 500}))
        build_marts(txn)
        maintenance.upsert_lines(txn, sales_frame(spark, make_line(2023, 4.0)))
        loads.append_new_sales(txn, write_sales_csv("appended", "8"))
    ingest_folder(store, write_sales_csv("landed", "16"))

    assert collect_sorted_rows(store.read(COUNTY_SALES), "year", "total_sales") == [
        (2023, 4.0),
        (2024, 26.0),
    ]
    assert_rows_equal(
        read_combined_marts(store.snapshot()),
        combine_marts(derive_marts(store.read(SALES), store.read(POPULATION))),
    )


def test_all_jobs_treat_archived_lines_as_existing_rows(spark, store, tmp_path):
    def make_record(invoice_id, month, dollars):
        return sales_record(
            invoice_id=invoice_id,
            ordered_on=f"2024-{month}-01",
            sales_dollars=dollars,
            sales_liters="1",
        )

    def make_line(invoice_id, month, dollars):
        return {
            "invoice_id": invoice_id,
            "ordered_on": date(2024, month, 1),
            "sales_dollars": dollars,
        }

    def run_and_get_total(job):
        with store.transaction() as txn:
            job(txn)
        assert_rows_equal(
            read_combined_marts(txn),
            combine_marts(derive_marts(all_sales(txn), txn.read(POPULATION))),
        )
        return store.read(COUNTY_SALES).first().total_sales

    records = [
        make_record("OLD", "01", "10"),
        make_record("AMENDED", "02", "100"),
        make_record("RECENT", "12", "1"),
    ]
    sales_dir = write_csv_file(tmp_path / "sales" / "year.csv", SALES_COLUMNS, *records)
    warehouse.set_up(
        store,
        sales_dir,
        write_csv_file(
            tmp_path / "people" / "all.csv", POPULATION_COLUMNS, COUNTY_ESTIMATE
        ),
    )
    incoming_df = sales_frame(
        spark, make_line("AMENDED", 2, 200.0), make_line("NEW", 12, 2.0)
    )

    assert run_and_get_total(lambda txn: maintenance.archive_old_months(txn, 1)) == 111
    assert (
        run_and_get_total(
            lambda txn: (
                loads.reload(txn, loads.SALES_CSV, sales_dir),
                build_marts(txn),
            )
        )
        == 111
    )
    assert run_and_get_total(lambda txn: loads.append_new_sales(txn, sales_dir)) == 111
    assert (
        run_and_get_total(lambda txn: maintenance.upsert_lines(txn, incoming_df)) == 213
    )
    assert main(["archive", f"--store={store.root}", "--months=1"], spark) == 0
    assert collect_sorted_rows(
        store.read(SALES_ARCHIVE), "invoice_id", "sales_dollars"
    ) == [("AMENDED", 200), ("OLD", 10)]
    assert (
        len(set(collect_sorted_rows(all_sales(store.snapshot()), "id")))
        == all_sales(store.snapshot()).count()
        == 4
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, store, stop_before_publishing
):
    def list_partition_files(month):
        return store.snapshot().read(SALES, [month]).inputFiles()

    with store.transaction() as txn:
        for months in ([1, 2, 3], [1] * 20 + [2], [1] * 9, [1]):
            txn.append(
                SALES,
                sales_frame(
                    spark, *({"ordered_on": date(2024, n, 1)} for n in months)
                ).drop("id"),
            )
    rows_before = collect_sorted_rows(store.read(SALES))
    march_files = list_partition_files(202403)

    stop_before_publishing(
        lambda: compaction.compact(store, SALES, target_rows=20), SALES.name
    )
    assert len(list_partition_files(202401)) == 4
    assert main(["compact", f"--store={store.root}", "--target-rows=20"], spark) == 0
    assert (
        len(list_partition_files(202401)) <= 2
        and len(list_partition_files(202402)) == 1
        and list_partition_files(202403) == march_files
    )
    assert (
        collect_sorted_rows(store.read(SALES)) == rows_before
        and compaction.compact(store, SALES, target_rows=20) == []
    )


def test_prediction_errors_cover_only_input_scores_and_are_stored_once(
    spark, store, tmp_path
):
    def evaluate_scores(dir_name, scoring_id):
        scores = make_frame(
            spark, LINE_SCORE_FIELDS, [{"scoring_id": scoring_id, "line_id": 1}]
        )
        data_dir = write_input_tables(
            tmp_path / dir_name,
            invoice_lines=sales_frame(spark, {}),
            line_scores=scores,
        )
        return collect_sorted_rows(
            evaluation.prediction_errors(spark, data_dir, str(store.root)), "scoring_id"
        )

    assert [
        evaluate_scores("first", 7),
        evaluate_scores("second", 8),
        evaluate_scores("again", 7),
    ] == [[(7,)], [(8,)], [(7,)]]
    assert store.read(PREDICTIONS).count() == 2


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["large batch", "small batch"])
def test_find_new_rows_returns_same_rows_with_and_without_broadcast_filter(
    spark, broadcast_rows
):
    def make_df(*rows):
        return create_literal_df(
            spark, rows, "name string, other string, amount double"
        )

    existing_df = make_df(("a", None, NAN), ("b", None, -0.0), ("c", None, 1.0))
    incoming_df = make_df(
        ("a", None, None), ("b", None, 0.0), (None, "c", 1.0), (None, "c", 1.0)
    )

    assert collect_sorted_rows(
        find_new_rows(incoming_df, existing_df, existing_df.columns, 4, broadcast_rows)
    ) == [(None, "c", 1.0)]


def test_retention_archives_whole_months_unchanged_and_is_idempotent(
    spark, store, tmp_path, stop_before_publishing
):
    dates = [
        date(2023, 11, 30),
        date(2023, 11, 30),
        date(2023, 12, 1),
        date(2024, 1, 2),
    ]
    lines = sales_frame(spark, *({"ordered_on": day} for day in dates))
    data_dir = write_input_tables(tmp_path / "data", invoice_lines=lines)

    def run():
        return maintenance.retention_archive(spark, data_dir, str(store.root), months=2)

    stop_before_publishing(run, SALES_ARCHIVE.name)
    for _ in range(2):
        monthly_counts = collect_sorted_rows(run(), "month", "destination", "row_count")
        assert monthly_counts == [(1, "live", 1), (11, "archive", 2), (12, "live", 1)]
    assert_rows_equal(store.read(SALES).union(store.read(SALES_ARCHIVE)), lines)


def test_late_arriving_lines_update_monthly_totals_exactly_once(spark, store, tmp_path):
    def make_line(month, dollars, created_at):
        return {
            "ordered_on": date(2024, month, 1),
            "sales_dollars": dollars,
            "created_at": created_at,
        }

    def update_mart(*lines):
        data_dir = write_input_tables(
            tmp_path / "data", invoice_lines=sales_frame(spark, *lines)
        )
        changes_df = maintenance.late_rows_mart_update(
            spark, data_dir, str(store.root), last_refresh=last_refresh
        )
        return collect_sorted_rows(
            changes_df, "month", "new_lines", "old_total", "new_total", "outcome"
        )

    last_refresh = datetime(2024, 6, 1)
    existing_lines = [
        make_line(1, 1.0, None),
        make_line(2, None, last_refresh - timedelta(seconds=1)),
    ]
    assert update_mart(
        *existing_lines,
        make_line(2, 2.0, last_refresh),
        make_line(3, NAN, last_refresh),
    ) == [
        (2, 1, None, 2.0, "updated"),
        (3, 1, None, None, "inserted"),
    ]
    assert update_mart() == []
    assert update_mart(make_line(1, 4.0, last_refresh + timedelta(days=1))) == [
        (1, 1, 1.0, 5.0, "updated")
    ]
    assert update_mart(
        make_line(1, 8.0, last_refresh + timedelta(days=1)), make_line(1, 16.0, None)
    ) == [(1, 2, 5.0, 29.0, "updated")]
    os.utime(tmp_path / "data" / "invoice_lines.parquet" / "part-0.parquet", (0, 0))
    assert len(update_mart()) == 3

    expected_df = store_sales(
        spark.read.parquet(str(tmp_path / "data" / "invoice_lines.parquet"))
    )
    assert_rows_equal(store.read(STORE_SALES).select(expected_df.columns), expected_df)


def test_change_detection_keeps_state_across_missing_files_days_and_runs(
    spark, store, tmp_path
):
    base_time = datetime(2024, 1, 1, 12)

    def detect_changes(*polls):
        rows = [
            (
                "a.csv",
                base_time + timedelta(minutes=poll_offset),
                mtime_offset and base_time + timedelta(minutes=mtime_offset),
                size,
            )
            for poll_offset, mtime_offset, size in polls
        ]
        data_dir = write_input_tables(
            tmp_path / "data",
            source_polls=create_literal_df(spark, rows, warehouse.POLLED_FILES.schema),
        )
        changes_df = warehouse.changed_sources(
            spark, data_dir, str(store.root)
        ).orderBy("polled_at")
        return [
            (row.change_kind, row.age_seconds, row.is_recent)
            for row in changes_df.collect()
        ]

    assert detect_changes(
        (0, -1, None),
        (0, -1, None),
        (5, None, None),
        (4000, -1, None),
        (4005, -2, None),
    ) == [
        ("new", 60.0, True),
        ("modified", 4007 * 60.0, False),
    ]
    assert detect_changes((4010, -2, None), (9000, 9001, 10)) == [
        ("modified", -60.0, True)
    ]
