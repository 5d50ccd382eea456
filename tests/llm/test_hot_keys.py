"""Skew tests: one text, source and host cover a third of the rows; no task may get them all, even without broadcasts."""

import pytest

from salescast.llm import exact_dedup, jobs, mixing, packing, sharding, url_filter
from salescast.runtime import materialize
from tests import test_skew
from tests.test_skew import ROW_COUNT, assert_balanced_partitions

plans_of_huge_inputs = test_skew.plans_of_huge_inputs


@pytest.fixture(scope="module")
def docs(spark):
    skewed_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 3) AS key"
    )
    return materialize(
        skewed_df.selectExpr(
            "id AS doc_id",
            "md5(string(key)) AS text",
            "string(key % 50) AS source",
            "id AS page_id",
            "concat('https://site', source, '.org/', id) AS url",
        )
    )


def test_exact_dedup_handles_skewed_text(docs):
    assert_balanced_partitions(exact_dedup.mark_duplicates(docs))


def test_mixing_handles_skewed_source(docs):
    assert_balanced_partitions(mixing.allocate(docs, jobs.build_mix_config(docs)))


def test_packing_handles_skewed_chunk_length(docs):
    assert_balanced_partitions(packing.pack_documents(docs, pool_pieces=100))


def test_sharding_handles_high_degree_document(docs):
    assert_balanced_partitions(sharding.assign_shards(docs, 4, max_rounds=1))


def test_url_filter_handles_skewed_host(docs):
    rules_df = url_filter.mine_rules(url_filter.apply_site_rules(docs, jobs.SITE_RULES))

    assert_balanced_partitions(url_filter.classify_urls(docs, rules_df))
