"""Read input tables from a data directory containing one ``<table>.parquet`` file or directory per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.conform import as_sales_columns
from salescast.schemas import Field, to_ddl

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored sales table."""
    return read_input(spark, data_dir, "invoice_lines")


def read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored population table."""
    return read_input(spark, data_dir, "population_estimates")


def read_warehouse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the public warehouse table, renaming its columns to match the sales table."""
    return as_sales_columns(read_input(spark, data_dir, "warehouse_lines"))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    fields: Sequence[Field],
    batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Read an input table as a file stream, with at most ``batch_bytes`` per micro-batch."""
    # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(fields)).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(pattern)
