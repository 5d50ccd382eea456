"""Streams must reach the same final state regardless of micro-batch boundaries, replayed input or restarts."""

import pytest
from pyspark.sql import functions as F

from salescast.plans import compaction
from salescast.runtime import get_shared_folder
from salescast.schemas import SALES_COLUMNS
from salescast.sources.inputs import read_input
from salescast.streaming import final_states_sql
from salescast.streaming.csv_ingest import FILE_LEDGER, QUARANTINED_FILES, ingest_folder
from salescast.streaming.daily_features import DAILY_FEATURES, stream_daily_features
from salescast.streaming.marts import stream_marts_refresh
from salescast.streaming.prediction_errors import (
    SCORING_METRICS,
    stream_prediction_errors,
)
from salescast.streaming.sink import batch_range_filter
from salescast.tables import SALES, STORE_SALES
from tests.support import (
    assert_matches_sql,
    write_input_tables,
    population_frame,
    collect_sorted_rows,
    sales_frame,
    sales_record,
    warehouse_frame,
    write_csv_file,
)


@pytest.mark.parametrize(
    ("job", "streamed", "static", "written", "final_state"),
    [
        (
            stream_marts_refresh,
            "invoice_lines",
            ["population_estimates"],
            STORE_SALES,
            final_states_sql.MARTS_OF_DISTINCT_LINES,
        ),
        (
            stream_daily_features,
            "warehouse_lines",
            [],
            DAILY_FEATURES,
            final_states_sql.DAILY_FEATURES,
        ),
        (
            stream_prediction_errors,
            "line_scores",
            ["invoice_lines"],
            SCORING_METRICS,
            final_states_sql.SCORING_METRICS,
        ),
    ],
    ids=["marts", "daily features", "prediction errors"],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark,
    small_data_dir,
    tmp_path,
    store,
    stop_before_publishing,
    job,
    streamed,
    static,
    written,
    final_state,
):
    source_df = read_input(spark, small_data_dir, streamed)
    in_first_batch = F.pmod(F.hash(*source_df.columns), F.lit(3)) > 0
    data_dir = tmp_path / "data"
    write_input_tables(
        data_dir, **{name: read_input(spark, small_data_dir, name) for name in static}
    )

    def run():
        return job(spark, str(data_dir), str(store.root))

    write_input_tables(data_dir, **{streamed: source_df.filter(in_first_batch)})
    run()
    write_input_tables(
        data_dir,
        **{streamed: source_df.filter(~in_first_batch).union(source_df.limit(20))},
    )
    stop_before_publishing(run, written.name)
    run()

    # Delete the last checkpoint commit to simulate a failure just after the batch was published.
    for commit in (tmp_path / "store" / "_streams").glob("*/commits/*1*"):
        commit.unlink()
    assert_matches_sql(run(), final_state, str(data_dir))


def test_late_arriving_line_rewrites_only_affected_partitions(spark, tmp_path, store):
    def run_and_list_files_by_month(dollars):
        data_dir = write_input_tables(
            tmp_path / "data",
            warehouse_lines=warehouse_frame(spark, {"ALDER": dollars}),
        )
        stream_daily_features(spark, data_dir, str(store.root))
        months = store.snapshot().periods(DAILY_FEATURES)
        return {
            month: store.snapshot().read(DAILY_FEATURES, [month]).inputFiles()
            for month in months
        }

    before = run_and_list_files_by_month([1] * 150)
    after = run_and_list_files_by_month([None] * 40 + [5])

    assert [month for month in after if after[month] != before[month]] == [
        202402,
        202403,
    ]


def test_files_are_loaded_or_quarantined_on_arrival(store, tmp_path):
    # Synthetic input files, one of which has a deliberately invalid date.
    valid_record = sales_record(sales_dollars="2.5")
    invalid_record = sales_record(ordered_on="2024-02-30")
    landing_dir = write_csv_file(
        tmp_path / "landing" / "monday [1] 50%.csv",
        SALES_COLUMNS,
        valid_record,
        valid_record,
    )
    ingest_folder(store, landing_dir)
    write_csv_file(
        tmp_path / "landing" / "tuesday.csv",
        SALES_COLUMNS,
        valid_record,
        invalid_record,
    )
    write_csv_file(tmp_path / "landing" / "wednesday.csv", SALES_COLUMNS, valid_record)
    scratch_before = get_shared_folder(store.spark).children()
    ingest_folder(store, landing_dir)

    assert get_shared_folder(store.spark).children() == scratch_before
    assert collect_sorted_rows(store.read(FILE_LEDGER)) == [
        ("monday [1] 50%.csv", "loaded", 2, 0, 1, 2.5),
        ("tuesday.csv", "bad_records", 2, 1, 0, 0.0),
        ("wednesday.csv", "loaded", 1, 0, 1, 2.5),
    ]
    assert len(set(collect_sorted_rows(store.read(SALES), "id"))) == 2
    assert collect_sorted_rows(store.read(QUARANTINED_FILES))[-1] == (
        "tuesday.csv",
        2,
        invalid_record,
        "ordered_on:bad_type",
    )


def test_small_batches_are_compacted_without_rewriting_large_folder(
    spark, tmp_path, store, monkeypatch
):
    def run_batch(invoice_numbers):
        lines = sales_frame(
            spark,
            *(
                {"invoice_id": f"{n:x}" * 8, "sales_dollars": 1.0}
                for n in invoice_numbers
            ),
        )
        return stream_marts_refresh(
            spark,
            write_input_tables(tmp_path / "data", invoice_lines=lines),
            str(store.root),
        )

    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    data_dir = write_input_tables(
        tmp_path / "data", population_estimates=population_frame(spark, {"estimate": 1})
    )
    run_batch(range(100, 5000))
    (large_folder,) = store.snapshot().folders(SALES)
    for batch in range(5):
        marts = run_batch([0, batch])
        assert len(
            store.snapshot().folders(SALES)
        ) == 2 and large_folder in store.snapshot().folders(SALES)
    assert_matches_sql(marts, final_states_sql.MARTS_OF_DISTINCT_LINES, data_dir)


def test_batch_range_filter_excludes_gap_after_outlier_id(spark):
    batch = spark.range(99_990, 100_000).union(spark.range(5, 6))

    assert collect_sorted_rows(
        spark.range(100_000).filter(batch_range_filter(batch, "id"))
    ) == collect_sorted_rows(batch)
    assert spark.range(9).filter(batch_range_filter(batch.limit(0), "id")).isEmpty()
