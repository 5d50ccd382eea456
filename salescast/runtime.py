"""Spark session utilities used by all jobs: shared storage, lineage truncation and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescast.sources.filesystem import SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A streaming micro-batch generates more than the default 100 classes, and the next batch reuses all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts to its session, and a per-session class loader slows every compilation and task.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_SCRATCH_LABEL = "salescast-scratch"
_current_scratch_dir: ContextVar[SharedPath | None] = ContextVar(
    "scratch_in_scope", default=None
)

_FILE_GROUP_SETTINGS = {
    # With one open writer per group, a task can skip the pre-write sort. Beyond this limit it falls back to sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Prevent a union of single-partition groups from collapsing into one task.
    "spark.sql.unionOutputPartitioning": "false",
}
_BUCKET_BYTES = 48 * 2**20
_file_group_lock = threading.Lock()
_file_group_users: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The jobs also run without these settings."""
    return SparkSession.builder.appName("salescast").config(map=SESSION_SETTINGS)


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="salescast-")
    if not sc.getCheckpointDir():
        # MLlib's iterative algorithms only truncate lineage if the SparkContext also has a checkpoint directory.
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, cleaned up when the ``scratch_scope`` or application exits."""
    scratch_dir = _current_scratch_dir.get() or get_shared_folder(
        spark
    ).new_scratch_folder(_SCRATCH_LABEL)
    return str(scratch_dir / uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created in the ``with`` block on exit. Required for long-running applications.

    DataFrames that depend on those results cannot be used afterwards.
    """
    with get_shared_folder(spark).temporary_folder(_SCRATCH_LABEL) as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back (using ``spark``, if given).

    The copy survives executor loss and has the same lifetime as any ``new_scratch_path``. Spark also gets
    accurate size statistics, which makes it a good lookup side for a join: it is broadcast when below the
    session's threshold, and otherwise shuffled in a way that lets Spark split skewed keys.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def grouping_by_files(spark: SparkSession) -> Iterator[None]:
    """Configure ``spark`` for file-based grouping, restoring the original settings when the last thread exits."""
    with _file_group_lock:
        ref_count, old_conf = _file_group_users.get(spark) or (
            0,
            {k: spark.conf.get(k) for k in _FILE_GROUP_SETTINGS},
        )
        _file_group_users[spark] = ref_count + 1, old_conf
        for setting in _FILE_GROUP_SETTINGS.items():
            spark.conf.set(*setting)
    try:
        yield
    finally:
        with _file_group_lock:
            ref_count, old_conf = _file_group_users.pop(spark)
            if ref_count > 1:
                _file_group_users[spark] = ref_count - 1, old_conf
            else:
                for setting in old_conf.items():
                    spark.conf.set(*setting)


def write_group_folders(frame: DataFrame, group_expr: str) -> list[SharedPath]:
    """Write ``frame`` to one scratch directory per value of ``group_expr``, a low-cardinality SQL expression.

    This avoids a shuffle and a sort. Wide rows are much smaller in Parquet than in shuffle files.
    """
    spark = frame.sparkSession
    output_dir = SharedPath(spark, new_scratch_path(spark))
    with grouping_by_files(spark):
        grouped = frame.withColumn("file_group", F.expr(group_expr))
        grouped.write.partitionBy("file_group").parquet(
            str(output_dir), compression="zstd"
        )
    return [
        output_dir / name
        for name in output_dir.children()
        if name.startswith("file_group=")
    ]


def materialize_groups(frame: DataFrame, group_expr: str) -> DataFrame:
    """Like ``materialize``, but with separate files per value of ``group_expr``, a low-cardinality SQL expression.

    Filters on the grouping columns can then skip other groups' files using Parquet statistics.
    """
    return frame.sparkSession.read.schema(frame.schema).parquet(
        *map(str, write_group_folders(frame, group_expr))
    )


def materialize_partitions(frame: DataFrame, partition_col: str) -> DataFrame:
    """Like ``materialize``, but partitioned by the low-cardinality column ``partition_col``.

    Filters on it prune partitions before files are assigned to tasks, and the compression codec matches ``materialize``.
    Unlike with ``materialize_groups``, a task therefore reads no more rows than from an unpartitioned copy.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    with grouping_by_files(spark):
        frame.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_buckets(frame: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key`` so that joins and aggregations on it do not shuffle these rows."""
    spark = frame.sparkSession
    name = f"salescast_scratch_{uuid.uuid4().hex}"
    if source_bytes := sum(
        SharedPath(spark, unquote(file)).size_bytes() for file in frame.inputFiles()
    ):
        min_buckets = min(
            spark.sparkContext.defaultParallelism, math.ceil(source_bytes / 2**20)
        )
        num_buckets = max(min_buckets, math.ceil(source_bytes / _BUCKET_BYTES))
    else:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with grouping_by_files(spark):
        frame.write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", path=new_scratch_path(spark), compression="zstd"
        )
    # Bucketing requires a catalog table. After the drop, the DataFrame keeps the bucket spec and the files remain.
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory. Unlike ``materialize``, this preserves its partitioning."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, so AQE does not coalesce small but expensive groups into one task."""
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, such as run metrics, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in ``timestamp_ntz`` columns."""
    return datetime.now(UTC).replace(tzinfo=None)
