"""Two-pass exact deduplication that shuffles only candidate duplicate rows.

The first pass builds a Bloom filter of text hashes that occur more than once. In the second, rows that miss the filter
are known to be unique and pass through. The remaining candidates are grouped by SHA-256 to eliminate false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.bloom import MAX_BLOCKS, BloomFilter
from salescast.llm.columns import null_to_empty
from salescast.llm.staging import stage

_SALT_BUCKETS = 256


def mark_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Full texts are compared without normalization, and null equals the empty string. The largest ``doc_id`` in each
    group is kept; null ids rank lowest. Identical rows each count toward ``group_size`` and get the same result.
    Empty input yields no rows. ``max_blocks`` caps the Bloom filter size and does not affect the result.
    """
    digests = stage(docs.select("doc_id", _sha256().alias("text_sha256")))
    bloom_key = F.xxhash64("text_sha256")
    candidates, unique = BloomFilter.of_repeated_keys(
        digests, bloom_key, max_blocks
    ).split(digests, bloom_key)

    # Salt every group: identical digests compress so well that Spark can fail to detect a skewed key.
    salted = candidates.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALT_BUCKETS))
    )
    keys = ["text_sha256", "salt"]
    partials = salted.groupBy(keys).agg(
        F.max("doc_id").alias("last_id"), F.count("*").alias("rows")
    )
    window = Window.partitionBy("text_sha256")
    totals = partials.withColumns(
        {
            "keep_id": F.max("last_id").over(window),
            "group_size": F.sum("rows").over(window),
        }
    )
    grouped = salted.join(totals, keys).drop("salt", "last_id", "rows")
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return grouped.unionByName(singletons).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all input columns. Identical rows are reduced to one.

    Map-side aggregation emits one row per text from each task, so large duplicate groups do not skew the shuffle.
    """
    bloom_key = F.xxhash64(null_to_empty("text"))
    candidates, unique = BloomFilter.of_repeated_keys(
        docs, bloom_key, max_blocks
    ).split(docs, bloom_key)
    deduplicated = candidates.groupBy(_sha256()).agg(
        F.max_by(F.struct("*"), F.struct("doc_id")).alias("row")
    )
    return unique.union(deduplicated.select("row.*"))


def _sha256() -> Column:
    return F.sha2(null_to_empty("text"), 256)
