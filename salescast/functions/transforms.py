"""Feature and target transforms for any numeric column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def interaction(feature: Column, category: Column, level: str) -> Column:
    """Multiply ``feature`` by a 0/1 indicator for ``category == level``. A null category does not match."""
    return feature * category.eqNullSafe(level).cast("int")


def square(feature: Column) -> Column:
    return feature * feature


def exceeds(feature: Column, threshold: float) -> Column:
    """Binarize ``feature``: 1 if strictly above ``threshold``, otherwise 0 (including for null)."""
    return F.when(feature > threshold, 1).otherwise(0)


def log_target(target: Column) -> Column:
    """Apply ``ln(1 + target)`` to reduce the skew of a long-tailed target. Return null where undefined."""
    return F.log1p(target)


def inverse_log_target(log_value: Column) -> Column:
    """Invert ``log_target`` to restore the original scale."""
    return F.expm1(log_value)
