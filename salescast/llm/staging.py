"""Staging of intermediate tables on shared storage, so they survive executor loss and leave little else on disk."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from salescast.runtime import new_scratch_path, scratch_scope

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers process a few megabytes of text at a time, so larger batches only waste JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet, clean up its shuffle files, and read it back.

    Spark has accurate size statistics for the staged table. As the lookup side of a join, it is therefore broadcast
    when under the session's threshold, and otherwise shuffled in a way that lets Spark split skewed keys.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read(compute(), path)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    _configure(spark, _WRITE_CONF)
    try:
        df.write.parquet(path)
    finally:
        _configure(spark, previous_conf)
    return spark.read.schema(df.schema).parquet(path)


def _configure(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
