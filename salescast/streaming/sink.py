"""Exactly-once sink that applies streaming micro-batches to a table store."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.plans import compaction
from salescast.runtime import materialize, scratch_scope
from salescast.sources.store import Table, TableStore, Transaction


def run_into_store(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
    growing: Sequence[Table] = (),
) -> None:
    """Run ``stream`` over all available data, or indefinitely if given a trigger ``interval`` like ``5 minutes``.

    Each micro-batch is committed atomically with its batch id. On restart, Spark replays the in-flight batch;
    if that batch id was already committed, the batch is skipped.
    After each batch, intermediate results are cleaned up and small folders are compacted in the ``growing`` tables
    (those the stream appends to), so neither accumulates in a long-running stream.
    """
    progress_key = f"stream:{stream_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Update mode is stateful: every batch, even a replayed one, must advance the state store exactly once.
            rows = materialize(batch, store.spark) if output_mode == "update" else batch
            if batch_id > store.snapshot().marks.get(progress_key, -1):
                with store.transaction() as changes:
                    apply_batch(changes, rows)
                    changes.marks[progress_key] = batch_id
        for table in growing:
            compaction.compact_small_folders(store, table, compaction.MAX_FOLDERS)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=str(store.root / "_streams" / stream_name)
    ).awaitTermination()


def batch_range_filter(batch: DataFrame, key_col: str, max_ranges: int = 32) -> Column:
    """Build a range predicate that covers every non-null value of the integer column ``key_col`` in ``batch``.

    Ids mostly increase over time, so Parquet statistics let the scan skip nearly all old files. The predicate has
    up to ``max_ranges`` ranges, so that one old id in a batch does not force a scan of all newer data.
    """
    min_key, max_key = batch.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.expr(f"{key_col} div {(max_key - min_key) // (max_ranges - 1) + 1}")
    bounds = (
        batch.filter(F.isnotnull(key_col))
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return F.expr(
        " OR ".join(
            f"({key_col} >= {low} AND {key_col} <= {high})"
            for _, low, high in sorted(bounds)
        )
    )
