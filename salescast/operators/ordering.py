"""Consecutive, globally ordered row numbers without a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.runtime import create_literal_df, materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    After a distributed sort, each partition numbers its own rows and offsets them by the row count of the
    preceding partitions. Tied rows share a partition, so ``order_by`` should end in tiebreaker columns.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_counter"), F.count("*")).collect()
    )
    first_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets = create_literal_df(
        df.sparkSession,
        [
            (partition, first - min_counter)
            for (partition, min_counter, _), first in zip(
                partition_stats, first_numbers
            )
        ],
        "_partition int, _shift bigint",
    )
    row_number = F.col("_counter") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets), "_partition").select(
        *df.columns, row_number.alias(output_col)
    )
