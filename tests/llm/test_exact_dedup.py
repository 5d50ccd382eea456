import hashlib

import pytest
from pyspark.sql import functions as F

from salescast.llm.bloom import BloomFilter
from salescast.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LONG = "é" * 2_000_000
TEXTS = ["a", "A", "a ", None, "", "a", LONG + "x", LONG + "y", LONG + "x"]


@pytest.mark.parametrize("max_blocks", [1, 1000], ids=["full filter", "roomy filter"])
def test_keeps_max_doc_id_per_distinct_text(spark, max_blocks):
    docs = with_clashing_columns(documents(spark, TEXTS))
    texts = [text or "" for text in TEXTS]
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}

    assert collect_sorted_rows(mark_duplicates(docs, max_blocks)) == [
        (
            doc_id,
            max_ids[text],
            texts.count(text),
            max_ids[text] == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]
    deduplicated = drop_exact_duplicates(docs, max_blocks)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        docs.filter(F.col("doc_id").isin(*max_ids.values()))
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a"])
    edge_cases = (
        docs.union(docs)
        .union(docs.selectExpr("null", "text"))
        .union(docs.selectExpr("null", "'b'"))
    )

    assert collect_sorted_rows(mark_duplicates(edge_cases).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 0, 3, False),
        (0, 0, 3, True),
        (0, 0, 3, True),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(edge_cases)) == [
        (None, "b"),
        (0, "a"),
    ]
    assert (
        mark_duplicates(docs.limit(0)).isEmpty()
        and drop_exact_duplicates(docs.limit(0)).isEmpty()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") < 10_000, F.col("id") % 100)
        .otherwise(F.col("id"))
        .alias("x")
    )
    candidates, unique = BloomFilter.of_repeated_keys(rows, F.xxhash64("x")).split(
        rows, F.xxhash64("x")
    )

    assert unique.filter("x < 100").isEmpty()
    assert 10_000 <= candidates.count() == 30_000 - unique.count() < 10_200
    assert "Exchange hashpartitioning" not in get_executed_plan(unique)


def test_shuffles_only_duplicate_candidates_and_uses_no_python_udfs(spark):
    deduplicated = drop_exact_duplicates(documents(spark, ["a", "a", "b"]))

    assert get_executed_plan(deduplicated).count(
        "Exchange hashpartitioning"
    ) == 1 and not uses_python_udf(deduplicated)
