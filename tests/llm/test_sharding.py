import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from salescast.llm.sharding import assign_shards, write_shards
from salescast.runtime import create_literal_df
from tests.llm.corpus import documents, uses_python_udf, with_clashing_columns
from tests.support import collect_sorted_rows


def test_balances_row_counts_and_splits_only_oversized_groups(spark):
    texts = (
        ["hot"] * 400
        + [f"group {n}" for n in range(40) for _ in range(2 + n % 5)]
        + [f"é{n}" for n in range(600)]
    )
    texts += [None, "", "x" * 3_000_000]
    random.Random(0).shuffle(texts)
    docs = with_clashing_columns(documents(spark, texts))
    null_id_df = docs.limit(1).withColumn("doc_id", docs["doc_id"] + None)
    assignments_df = assign_shards(docs.union(docs.limit(5)).union(null_id_df), 6)
    rows = assignments_df.orderBy("doc_id").collect()

    encoded_texts = [(text or "").encode() for text in texts]
    assert [row[:3] for row in rows] == [
        (n, len(data) + 8, zlib.crc32(data)) for n, data in enumerate(encoded_texts)
    ]
    slots_by_shard = defaultdict(list)
    shard_counts_by_text = defaultdict(Counter)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_counts_by_text[encoded_texts[row.doc_id]][row.shard] += 1
    assert [sorted(slots_by_shard[shard]) for shard in range(6)] == [
        list(range(194))
    ] * 5 + [list(range(193))]
    assert [
        text for text, shards in shard_counts_by_text.items() if len(shards) > 1
    ] == [b"hot"]
    assert max(shard_counts_by_text[b"hot"].values()) > 140 and not uses_python_udf(
        assignments_df
    )


def test_detects_communities_from_provided_edges(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10), 1.0) for n in range(200) for _ in range(4)
    ]
    invalid_edges = [
        (0, 999, 1.0),
        (None, 1, 1.0),
        (1, 150, None),
        (2, 160, float("nan")),
    ]
    edges_df = create_literal_df(
        spark, edges + invalid_edges, "doc_id bigint, neighbour bigint, weight double"
    )
    docs = documents(spark, map(str, range(300)))
    shard_by_doc = dict(
        collect_sorted_rows(
            assign_shards(docs, 3, edges_df, max_rounds=5), "doc_id", "shard"
        )
    )

    assert Counter(shard_by_doc.values()) == {0: 100, 1: 100, 2: 100}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst, _ in edges
    ) < 0.15 * len(edges)


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_full_shards_swap_documents_and_stay_balanced(spark, balance):
    edges = [(n, dst, 1.0) for n in range(300) for dst in range(n // 5 * 5, n)]
    edges_df = create_literal_df(
        spark, edges, "doc_id bigint, neighbour bigint, weight double"
    )
    docs = documents(spark, (f"{n:03d}" for n in range(300)))
    shard_by_doc = dict(
        collect_sorted_rows(
            assign_shards(docs, 3, edges_df, balance, max_rounds=3), "doc_id", "shard"
        )
    )

    assert Counter(shard_by_doc.values()) == {0: 100, 1: 100, 2: 100}
    # Every document has edges, so no shard ever has spare capacity. Random assignment cuts two thirds of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst, _ in edges
    ) < 0.25 * len(edges)


def test_byte_balanced_shards_are_deterministic_and_round_trip_through_parquet(
    spark, tmp_path
):
    rng = random.Random(2)
    docs = documents(spark, ["x" * rng.randrange(900) for _ in range(400)])
    first_df, second_df = (
        assign_shards(docs.repartition(n), 4, balance="bytes") for n in (1, 5)
    )
    sizes = [size for _, size in first_df.groupBy("shard").sum("size").collect()]

    assert (
        collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
        and len(sizes) == 4
        and max(sizes) - min(sizes) <= 2 * 908
    )
    write_shards(docs, first_df, str(tmp_path / "shards"))
    columns = ("doc_id", "shard", "slot", "text")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *columns) == collect_sorted_rows(
        first_df.join(docs, "doc_id"), *columns
    )


def test_adjacent_slots_have_randomly_ordered_doc_ids(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    doc_ids_by_slot = [
        doc_id
        for _, doc_id in sorted(
            assign_shards(docs, 1).select("slot", "doc_id").collect()
        )
    ]

    assert sum(
        prev_id < next_id for prev_id, next_id in pairwise(doc_ids_by_slot)
    ) == pytest.approx(10_000, rel=0.03)


def test_handles_fewer_documents_than_shards_and_rejects_invalid_balance(spark):
    assert collect_sorted_rows(
        assign_shards(documents(spark, ["a", "a"]), 24), "shard", "slot"
    ) == [(0, 0), (1, 0)]
    assert assign_shards(documents(spark, []), 24).isEmpty()
    with pytest.raises(ValueError, match="balance"):
        assign_shards(documents(spark, []), 24, balance="words")
