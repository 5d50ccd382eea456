"""Bounded, deterministic samples for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import stage


def labelled_sample(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``max_documents`` labelled ids, sampled by hash without shuffling text.

    Labels are cast to boolean. Null labels and null texts are dropped, and conflicting labels resolve to true.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    deduplicated_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_df = deduplicated_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return stage(
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_df), "doc_id")
        .distinct()
    )
