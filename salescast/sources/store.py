"""Parquet table store with atomic, manifest-based commits.

Overwriting a Parquet folder deletes the old data before the new data is committed. Jobs therefore write each
change to a new folder and then commit by publishing a manifest, a small JSON file that lists the current folders
of every table. A job that fails before the commit leaves the tables unchanged, so it is safe to retry.

    <root>/_manifests/0000000007.json
    <root>/sales/<write_id>/period=202401/part-*.parquet

This module never deletes data files. A store supports only one writer at a time.
"""

import json
import logging
import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.runtime import (
    write_group_folders,
    grouping_by_files,
    create_literal_df,
    scratch_scope,
    get_shared_folder,
    utc_now,
)
from salescast.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

_MIN_BULK_TASK_BYTES = 2**20
_MAX_BULK_TASK_BYTES = 12 * 2**20

PeriodFolders = dict[int, list[SharedPath]]


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    ``schema`` declares the columns; if omitted, it is inferred from the DataFrame being written. If it declares
    ``id`` and ``created_at``, rows without an id are assigned a surrogate key and the load timestamp. ``period``
    is the integer SQL expression that the table is partitioned by, such as the month of a sale.
    ``sorted_by`` sets the sort order within each file, which enables data skipping with Parquet statistics.
    """

    name: str
    schema: str | None = None
    period: str | None = None
    sorted_by: tuple[str, ...] = ()

    def periods_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted distinct periods in ``rows``. Calendar periods are few enough to collect safely."""
        return sorted(
            row[0] for row in rows.select(F.expr(self.period)).distinct().collect()
        )


@dataclass(frozen=True)
class WriteResult:
    """Result of a write: the rows as stored, the row count and the sum of the ``tally`` column."""

    rows: DataFrame
    count: int
    tally: int


class Snapshot:
    """A view of the store's tables at a single manifest version.

    ``marks`` holds small metadata values that must be committed atomically with the tables, such as job progress.
    """

    def __init__(self, spark: SparkSession, root: SharedPath):
        self.spark = spark
        self._root = root
        latest_manifest_path = (root / "_manifests").last_child(".json")
        manifest = (
            json.loads(latest_manifest_path.read_text()) if latest_manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def exists(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read ``table``. If ``periods`` is given, all other partitions are pruned before file listing."""
        if not self.exists(table):
            raise LookupError(f"There is no table {table.name} in {self._root}")
        folders = self._tables[table.name]["folders"]
        if periods is None:
            return self._scan(table, folders)
        selected_folders = [
            path
            for path, period in folders.items()
            if period is None or period in periods
        ]
        return self._scan(table, selected_folders).filter(
            F.expr(table.period).isin(*periods)
        )

    def periods(self, table: Table) -> list[int]:
        """Return the non-empty periods of ``table``. Only attached external data requires a scan."""
        folders = self._tables[table.name]["folders"]
        external_folders = [path for path, period in folders.items() if period is None]
        external_periods = (
            table.periods_of(self._scan(table, external_folders))
            if external_folders
            else []
        )
        return sorted({*folders.values(), *external_periods} - {None})

    def folders(self, table: Table) -> dict[str, int | None]:
        """Map each managed folder of ``table``, relative to the store root, to its period."""
        return {
            path: period
            for path, period in self._tables[table.name]["folders"].items()
            if ":" not in path
        }

    def next_id(self, table: Table) -> int:
        """Return an id greater than any that ``table`` has ever contained."""
        return self._tables[table.name]["next_id"]

    def note(self, table: Table) -> str | None:
        """Return the metadata note set by the last job that wrote to ``table``, if any."""
        return self._tables.get(table.name, {}).get("note")

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = self._tables[table.name]["schema"]
        if not folders:
            return create_literal_df(self.spark, [], schema)
        # External folders are recorded as URIs, and managed folders as paths relative to the root.
        paths = [
            folder if ":" in folder else str(self._root / folder) for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Transaction(Snapshot):
    """An atomic set of changes. A transaction reads its own writes; other readers see them after ``publish``.

    With ``bulk``, rows are partitioned by period through staging files instead of a shuffle. This costs one extra
    Spark job per write but uses far less disk, so it suits transactions that rewrite much of a table.
    """

    def __init__(self, spark: SparkSession, root: SharedPath, bulk: bool = False):
        super().__init__(spark, root)
        self._bulk = bulk

    def create(self, table: Table) -> None:
        """Create an empty ``table`` if it does not exist."""
        self._tables.setdefault(
            table.name, {"schema": table.schema, "folders": {}, "next_id": 1}
        )

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data as ``table`` without copying it. No-op if the table exists."""
        if self.exists(table):
            return
        max_id = self.spark.read.parquet(path).agg(F.max("id")).first()[0] or 0
        folders = {SharedPath(self.spark, path).qualified(): None}
        self._tables[table.name] = {
            "schema": table.schema,
            "folders": folders,
            "next_id": max_id + 1,
        }

    def drop(self, table: Table) -> None:
        """Remove ``table`` from the manifest if it exists."""
        self._tables.pop(table.name, None)

    def clear(self, table: Table) -> None:
        """Truncate ``table`` without scanning it. Ids of the removed rows are not reused."""
        self._tables[table.name]["folders"] = {}

    def replace(
        self, table: Table, rows: DataFrame, tally: str | None = None
    ) -> WriteResult:
        """Overwrite ``table`` with ``rows``. The ``tally`` column is summed during the write but not stored."""
        self.create(table)
        self._tables[table.name].update(schema=table.schema, folders={})
        return self._add(table, rows, tally=tally)

    def replace_periods(
        self,
        table: Table,
        periods: Collection[int],
        rows: DataFrame,
        max_files: Mapping[int, int] | None = None,
    ) -> WriteResult:
        """Overwrite only the partitions in ``periods`` with ``rows``. ``max_files`` caps the file count of each."""
        self.remove_periods(table, periods)
        return self._add(table, rows, max_files=max_files)

    def merge_folders(self, table: Table, folders: Collection[str]) -> None:
        """Compact the given ``folders`` of ``table`` into one folder per period."""
        rows = self._scan(table, folders)
        for folder in folders:
            del self._tables[table.name]["folders"][folder]
        self._add(table, rows)

    def remove_periods(self, table: Table, periods: Collection[int]) -> None:
        """Drop ``periods`` from ``table``. Only external data, which is not partitioned, is rewritten."""
        entry = self._tables[table.name]
        external_folders = [
            path for path, period in entry["folders"].items() if period is None
        ]
        entry["folders"] = {
            path: period
            for path, period in entry["folders"].items()
            if period not in (None, *periods)
        }
        if external_folders:
            self.append(
                table,
                self._scan(table, external_folders).filter(
                    ~F.expr(table.period).isin(*periods)
                ),
            )

    def move_periods(
        self, source: Table, target: Table, periods: Collection[int]
    ) -> WriteResult:
        """Append ``periods`` of ``source`` to the identically partitioned ``target``, then drop them from ``source``.

        In bulk mode, external data is staged by period once for both tables. Managed folders are already partitioned.
        """
        if not self._bulk:
            result = self.append(target, self.read(source, periods))
            self.remove_periods(source, periods)
            return result

        entry = self._tables[source.name]
        managed_folders = self.folders(source)
        external_folders = [
            path for path in entry["folders"] if path not in managed_folders
        ]
        external_rows = self._scan(source, external_folders).filter(
            F.expr(source.period).isNotNull()
        )
        with scratch_scope(self.spark):
            retained_folders = (
                _stage_by_period(source, external_rows) if external_folders else {}
            )
            folders_to_move = {
                period: retained_folders.pop(period)
                for period in periods
                if period in retained_folders
            }
            for path, period in managed_folders.items():
                if period in periods:
                    folders_to_move.setdefault(period, []).append(self._root / path)
            result = self.append(target, self.read(source, periods), folders_to_move)
            entry["folders"] = managed_folders
            self.remove_periods(source, periods)
            if retained_folders:
                self.append(
                    source,
                    external_rows.filter(~F.expr(source.period).isin(*periods)),
                    retained_folders,
                )
        return result

    def append(
        self, table: Table, rows: DataFrame, grouped: PeriodFolders | None = None
    ) -> WriteResult:
        """Append ``rows`` to ``table``, creating the table if it does not exist.

        If ``grouped`` lists per-period folders that contain exactly these rows, a bulk write reads them directly.
        """
        return self._add(table, rows, grouped=grouped)

    def leave_note(self, table: Table, note: str) -> None:
        """Set a metadata note on the current contents of ``table``. The next write to the table clears it."""
        self._tables[table.name]["note"] = note

    def publish(self) -> None:
        """Commit the transaction. Fails if another writer has committed since it began."""
        manifest = {
            "version": self.version + 1,
            "tables": self._tables,
            "marks": self.marks,
        }
        (self._root / "_manifests" / f"{self.version + 1:010d}.json").create_text(
            json.dumps(manifest)
        )

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        tally: str | None = None,
        max_files: Mapping[int, int] | None = None,
        grouped: PeriodFolders | None = None,
    ) -> WriteResult:
        self.create(table)
        entry = self._tables[table.name]
        entry["schema"] = entry["schema"] or rows.schema.toNullable().toDDL()
        entry.pop("note", None)
        folder = f"{table.name}/{uuid.uuid4().hex}"

        path = str(self._root / folder)
        if self._bulk and table.period and not max_files:
            metrics = _write_in_bulk(
                table, rows, path, entry["next_id"], tally, grouped
            )
        else:
            metrics = _write(
                table,
                _repartition_by_period(table, rows, max_files),
                path,
                entry["next_id"],
                tally,
            )
        if metrics["rows"]:
            entry["folders"].update(
                self._period_folders(folder) if table.period else {folder: None}
            )
            entry["next_id"] = max(entry["next_id"], metrics["last_id"] + 1)
        log.info("Wrote %d rows to %s", metrics["rows"], table.name)
        return WriteResult(
            self._scan(table, [folder]), metrics["rows"], metrics["tally"] or 0
        )

    def _period_folders(self, folder: str) -> dict[str, int]:
        names = [
            name
            for name in (self._root / folder).children()
            if name.startswith("period=")
        ]
        return {f"{folder}/{name}": int(name.removeprefix("period=")) for name in names}


class TableStore:
    """A namespace of tables under one folder. If ``root`` is omitted, a new path in the shared folder is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            SharedPath(spark, root)
            if root
            else get_shared_folder(spark) / f"salescast-store-{uuid.uuid4().hex}"
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    @contextmanager
    def transaction(self, bulk: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the ``with`` block exits without an error."""
        changes = Transaction(self.spark, self.root, bulk)
        yield changes
        changes.publish()

    def create(self, *tables: Table) -> None:
        """Create any of ``tables`` that do not exist."""
        with self.transaction() as changes:
            for table in tables:
                changes.create(table)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite ``table`` and return the stored data, restricted to the columns of ``rows``."""
        with self.transaction() as changes:
            return changes.replace(table, rows).rows.select(rows.columns)

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name, for use with ``spark.sql``."""
        snapshot = self.snapshot()
        for name in snapshot.table_names():
            snapshot.read(Table(name)).createOrReplaceTempView(name)


def _repartition_by_period(
    table: Table, rows: DataFrame, max_files: Mapping[int, int] | None
) -> DataFrame:
    """Add the ``period`` column and repartition ``rows`` for writing. No-op for unpartitioned tables."""
    if not table.period:
        return rows
    with_period = rows.withColumn("period", F.expr(table.period))
    if not max_files:
        # Rebalancing keeps the file count per period low while still splitting large periods across tasks.
        return with_period.hint("rebalance", "period")
    # Use one task per output file. With hash partitioning, some tasks would have to sort several files at once.
    *offsets, num_partitions = accumulate(max_files.values(), initial=0)
    offset, num_files = (
        F.map_from_arrays(F.lit(list(max_files)), F.lit(values))[F.col("period")]
        for values in (offsets, list(max_files.values()))
    )
    return with_period.repartitionById(
        num_partitions,
        (offset + F.pmod(F.xxhash64(*rows.columns), num_files)).cast("int"),
    )


def _stage_by_period(table: Table, rows: DataFrame) -> PeriodFolders:
    """Write ``rows`` to one staging folder per period."""
    return {
        int(str(folder).rpartition("=")[2]): [folder]
        for folder in write_group_folders(rows, table.period)
    }


def _write_in_bulk(
    table: Table,
    rows: DataFrame,
    path: str,
    next_id: int,
    tally: str | None,
    grouped: PeriodFolders | None,
) -> dict[str, int]:
    """Write ``rows`` via per-period staging folders. Small periods share a task; large ones are split across tasks."""
    spark = rows.sparkSession
    with scratch_scope(spark), grouping_by_files(spark):
        grouped = grouped or _stage_by_period(table, rows)
        sizes = {
            period: sum(folder.size_bytes() for folder in grouped[period])
            for period in sorted(grouped)
        }
        bytes_per_task = sum(sizes.values()) / spark.sparkContext.defaultParallelism
        group_dfs = [
            spark.read.schema(rows.schema)
            .parquet(*(str(folder) for period in periods for folder in grouped[period]))
            .coalesce(math.ceil(size / _MAX_BULK_TASK_BYTES))
            for periods, size in _group_periods_by_size(
                sizes,
                min(max(bytes_per_task, _MIN_BULK_TASK_BYTES), _MAX_BULK_TASK_BYTES),
            )
        ]
        partitioned = reduce(DataFrame.union, group_dfs or [rows.limit(0)]).withColumn(
            "period", F.expr(table.period)
        )
        return _write(table, partitioned, path, next_id, tally, compression="zstd")


def _group_periods_by_size(
    sizes: Mapping[int, int], max_bytes: float
) -> Iterator[tuple[list[int], int]]:
    """Yield groups of consecutive periods and their total bytes. Only a one-period group can exceed ``max_bytes``."""
    periods, total_bytes = [], 0
    for period, size in sizes.items():
        if periods and total_bytes + size > max_bytes:
            yield periods, total_bytes
            periods, total_bytes = [], 0
        periods.append(period)
        total_bytes += size
    if periods:
        yield periods, total_bytes


def _write(
    table: Table,
    rows: DataFrame,
    path: str,
    next_id: int,
    tally: str | None,
    compression: str | None = None,
) -> dict[str, int]:
    """Write pre-partitioned ``rows`` in the table's layout, observing row count, max id and ``tally`` sum in one pass."""
    partition_cols = ["period"] if table.period else []
    tally_cols = [tally] if tally else []
    if partition_cols or table.sorted_by:
        rows = rows.sortWithinPartitions(*partition_cols, *table.sorted_by)
    if table.schema:
        rows = rows.select(
            *_declared_columns(table, rows.columns, next_id),
            *partition_cols,
            *tally_cols,
        )

    observation = Observation()
    id_col = F.col("id") if table.schema and "id" in rows.columns else F.lit(0)
    agg_exprs = (
        F.count("*").alias("rows"),
        F.max(id_col).alias("last_id"),
        F.sum(tally or F.lit(0)).alias("tally"),
    )
    rows.observe(observation, *agg_exprs).drop(*tally_cols).write.partitionBy(
        *partition_cols
    ).parquet(path, compression=compression)
    return observation.get


def _declared_columns(
    table: Table, input_cols: list[str], next_id: int
) -> Iterator[Column]:
    defaults = {
        "id": F.monotonically_increasing_id() + next_id,
        "created_at": F.lit(utc_now().isoformat()).cast("timestamp_ntz"),
    }
    for field in StructType.fromDDL(table.schema):
        if field.name not in defaults:
            yield F.col(field.name).cast(field.dataType)
        elif "id" in input_cols:
            yield F.when(F.isnull("id"), defaults[field.name]).otherwise(
                F.col(field.name)
            ).alias(field.name)
        else:
            yield defaults[field.name].alias(field.name)
