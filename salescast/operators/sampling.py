"""Deterministic sampling based on a hash of the invoice id, independent of row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**32


def sample_lines(sales: DataFrame, size: int) -> DataFrame:
    """Sample ``size`` lines, numbered by ``sample_no``. A smaller sample is a prefix of a larger one."""
    sort_keys = [F.md5("invoice_id"), F.col("id")]
    sampled = sales.orderBy(sort_keys).limit(size)
    return sampled.select(
        F.row_number().over(Window.orderBy(sort_keys)).alias("sample_no"), "*"
    )


def sample_invoices(sales: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all lines for about ``fraction`` of the invoice ids. Sampled lines stay in the sample as data is added."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "invoice_id"), F.lit(_HASH_BUCKETS))
    return sales.filter(bucket < fraction * _HASH_BUCKETS)
