"""Read sales lines from external data sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.operators.conform import as_sales_columns, require_columns
from salescast.schemas import SALES_COLUMNS


def jdbc_partition_options(period: DateRange) -> dict[str, str]:
    """Return JDBC options for reading a sales table in parallel, with one partition of ``period`` per connection."""
    return {
        "partitionColumn": "ordered_on",
        "lowerBound": period.start.isoformat(),
        "upperBound": period.end.isoformat(),
        "numPartitions": "24",
        "fetchsize": "10000",
    }


def read_external_lines(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """Read the sales lines in ``period`` from any Spark data source, using the sales table's column names.

    The source may use either the sales or the public warehouse column names. The date filter and column
    projection are pushed down. For ``jdbc``, ``options`` extend and override ``jdbc_partition_options``.
    """
    defaults = jdbc_partition_options(period) if source_format == "jdbc" else {}
    lines = spark.read.format(source_format).options(**{**defaults, **options}).load()
    if "ordered_on" not in lines.columns:
        lines = as_sales_columns(lines)
    require_columns(lines, SALES_COLUMNS)
    return lines.filter(period.contains("ordered_on"))
