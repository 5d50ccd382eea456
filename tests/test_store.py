import pytest

from salescast.runtime import (
    create_literal_df,
    map_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from salescast.sources.filesystem import SharedPath
from salescast.sources.store import Table, TableStore
from tests.support import collect_sorted_rows

READINGS = Table(
    "readings",
    "id bigint, year int, value double, created_at timestamp_ntz",
    period="year",
)


def readings(spark, *rows):
    return create_literal_df(spark, rows, "year int, value double")


def test_append_assigns_unique_ids_and_load_timestamp(spark, store):
    with store.transaction() as txn:
        first_write = txn.append(
            READINGS, readings(spark, (2024, 1.0), (2025, 2.0), (2025, 2.0))
        )
    with store.transaction() as txn:
        second_write = txn.append(READINGS, readings(spark, (2024, 3.0)))

    stored_rows = collect_sorted_rows(store.read(READINGS), "id", "created_at")
    assert (first_write.count, second_write.count) == (3, 1)
    assert len({row_id for row_id, _ in stored_rows}) == 4
    assert all(created_at for _, created_at in stored_rows)


def test_empty_write_creates_empty_table_with_schema(spark, store):
    empty_df = (
        materialize(readings(spark, (2024, 1.0)))
        .filter("value < 0")
        .groupBy("year", "value")
        .count()
    )
    with store.transaction() as txn:
        result = txn.replace(READINGS, empty_df)

    assert result.count == 0 and collect_sorted_rows(result.rows) == []
    assert store.read(READINGS).columns == ["id", "year", "value", "created_at"]


def test_failed_transaction_rolls_back_all_tables(spark, store):
    store.replace(READINGS, readings(spark, (2024, 1.0)))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace(READINGS, readings(spark, (2025, 2.0)))
        txn.replace(Table("other"), readings(spark, (2025, 2.0)))
        assert collect_sorted_rows(txn.read(READINGS), "value") == [(2.0,)]
        raise ZeroDivisionError

    assert store.snapshot().table_names() == ["readings"]
    assert collect_sorted_rows(store.read(READINGS), "value") == [(1.0,)]


def test_concurrent_write_conflict_rejects_second_commit(store):
    with pytest.raises(FileExistsError), store.transaction() as outer_txn:
        outer_txn.marks["writer"] = "slow"
        with store.transaction() as inner_txn:
            inner_txn.marks["writer"] = "quick"

    assert store.snapshot().marks == {"writer": "quick"}


def test_snapshot_reads_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store [a] {b}"))
    for number in range(12):
        with store.transaction() as txn:
            txn.marks["number"] = number

    assert (store.snapshot().version, store.snapshot().marks) == (12, {"number": 11})


def test_partition_overwrite_leaves_other_partitions_untouched(spark, store):
    store.replace(READINGS, readings(spark, (2023, 1.0), (2024, 2.0)))
    files_before = store.snapshot().read(READINGS, [2023]).inputFiles()
    with store.transaction() as txn:
        txn.replace_periods(READINGS, [2024], readings(spark, (2024, 5.0)))

    assert (
        len(files_before) == 1
        and files_before == store.snapshot().read(READINGS, [2023]).inputFiles()
    )
    assert collect_sorted_rows(store.read(READINGS), "year", "value") == [
        (2023, 1.0),
        (2024, 5.0),
    ]


def test_attach_preserves_external_ids_and_files(spark, store, tmp_path):
    external_path = str(tmp_path / "outside")
    create_literal_df(
        spark, [(70, 2023, 1.0, None), (71, 2024, 2.0, None)], READINGS.schema
    ).write.parquet(external_path)
    with store.transaction() as txn:
        txn.attach(READINGS, external_path)
        assert txn.periods(READINGS) == [2023, 2024]
        txn.replace_periods(READINGS, [2024], readings(spark, (2024, 5.0)))

    existing_row, new_row = collect_sorted_rows(store.read(READINGS))
    assert existing_row == (70, 2023, 1.0, None)
    assert new_row[0] > 71 and new_row[3] is not None
    assert spark.read.parquet(external_path).count() == 2


def test_table_note_is_cleared_by_next_write(spark, store):
    with store.transaction() as txn:
        txn.create(READINGS)
        txn.leave_note(READINGS, "complete")
    assert store.snapshot().note(READINGS) == "complete"

    store.replace(READINGS, readings(spark, (2024, 1.0)))
    assert store.snapshot().note(READINGS) is None


def test_tables_can_be_queried_by_name_from_another_store_instance(spark, store):
    store.replace(READINGS, readings(spark, (2024, 1.0), (2025, 2.0)))
    TableStore(spark, str(store.root)).create_views()

    assert spark.sql("SELECT sum(value) FROM readings").first()[0] == 3.0
    with pytest.raises(LookupError, match="missing"):
        store.read(Table("missing"))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))

    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        str(get_shared_folder(spark)).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_by_its_threads(spark):
    existing_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        files = [file for df in scoped_dfs for file in df.inputFiles()]
        raise ZeroDivisionError

    assert files and not any(SharedPath(spark, file).exists() for file in files)
    assert (
        collect_sorted_rows(existing_df)
        == collect_sorted_rows(materialize(spark.range(1)))
        == [(0,)]
    )
