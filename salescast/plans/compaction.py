"""Keeping tables that are appended to again and again in few files and folders."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.sources.store import Snapshot, Table, TableStore

log = logging.getLogger(__name__)

TARGET_FILE_ROWS = 1_000_000
MAX_FOLDERS = 16


def get_file_layout(snapshot: Snapshot, table: Table) -> DataFrame:
    """Per ``period`` of ``table``, its ``rows`` and the ``files`` that hold them."""
    by_file = snapshot.read(table).select(
        F.expr(table.period).alias("period"), F.input_file_name().alias("file")
    )
    return by_file.groupBy("period").agg(
        F.count("*").alias("rows"), F.count_distinct("file").alias("files")
    )


def compact(
    store: TableStore, table: Table, target_rows: int = TARGET_FILE_ROWS
) -> list[int]:
    """Rewrite the periods that have more than one file per ``target_rows``, and return them. No value changes.

    The new files take effect together, and only if they hold every row.
    """
    snapshot = store.snapshot()
    # One row per period of the calendar.
    layout = get_file_layout(snapshot, table).collect()
    fragmented = {
        period: rows
        for period, rows, files in layout
        if files > math.ceil(rows / target_rows)
    }
    if fragmented:
        max_files = {
            period: math.ceil(rows / target_rows) for period, rows in fragmented.items()
        }
        with store.transaction() as changes:
            written = changes.replace_periods(
                table, fragmented, changes.read(table, fragmented), max_files
            )
            if written.count != sum(fragmented.values()):
                raise RuntimeError(f"{table.name} changed while it was being compacted")
    log.info(
        "Compacted %d of the %d periods of %s", len(fragmented), len(layout), table.name
    )
    return sorted(fragmented)


def compact_small_folders(
    store: TableStore, table: Table, max_folders: int = MAX_FOLDERS
) -> None:
    """Merge the small folders of each period that has more than ``max_folders``. Otherwise no job runs.

    A folder is rewritten only together with at least as much other data, or as one of the smaller half. A stream can
    therefore call this after every batch: a row is rewritten a few times in its life, and not with every merge.
    """
    by_period = defaultdict(list)
    for folder, period in store.snapshot().folders(table).items():
        by_period[period].append(folder)
    crowded = (folders for folders in by_period.values() if len(folders) > max_folders)
    chosen = [
        small
        for folders in crowded
        for small in _select_folders_to_compact(
            {x: (store.root / x).size_bytes() for x in folders}
        )
    ]
    if chosen:
        with store.transaction() as changes:
            changes.merge_folders(table, chosen)


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    chosen, total = [], 0
    for folder in sorted(sizes, key=sizes.get):
        if 2 * len(chosen) > len(sizes) and sizes[folder] > total:
            break
        chosen.append(folder)
        total += sizes[folder]
    return chosen
