"""Shared column expressions for text and arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MARKUP_SYMBOL = r"[#*$%&|<>]"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(doc_id: Column | str, fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``. Other tools can reproduce this split."""
    return (F.crc32(F.concat_ws("", doc_id).cast("binary")) % folds) == fold


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Doubling the stride at each step (Hillis-Steele) takes O(n log n), versus O(n^2) for appending to an accumulator.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2.0, step).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)
