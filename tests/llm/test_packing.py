import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.llm.packing import assemble_sequences, best_fit, pack_documents
from tests.llm.corpus import documents, with_clashing_columns, split_words
from tests.support import collect_sorted_rows

COSTS = {4: 6.0, 8: 9.0, 16: 24.0}


def test_best_fit_opens_bins_at_lowest_cost_per_token_then_shrinks_them():
    bins, offsets, capacities, loads = best_fit([10, 7, 4, 4, 3, 2, 1], COSTS)

    assert (bins, offsets) == ([0, 1, 0, 2, 2, 0, 1], [0, 0, 10, 0, 4, 14, 7])
    assert (capacities, loads) == ([16, 8, 8], [16, 8, 7])
    assert best_fit([4, 7], COSTS)[2] == [4, 8]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    remaining, expected = [], []
    for size in sizes:
        _, bin_id = min(
            ((free, n) for n, free in enumerate(remaining) if free >= size),
            default=(16, len(remaining)),
        )
        remaining[bin_id : bin_id + 1] = [[*remaining, 16][bin_id] - size]
        expected.append(bin_id)

    assert best_fit(sizes, {16: 1.0})[0] == expected


def test_packing_preserves_all_tokens_with_little_padding(spark):
    rng = random.Random(0)
    sizes = [int(rng.expovariate(1 / 20)) for _ in range(600)] + [128, 256, 20_000]
    texts = [
        " ".join(f"{doc_id}:{n}" for n in range(size))
        for doc_id, size in enumerate(sizes)
    ] + [None]
    docs = with_clashing_columns(documents(spark, texts))
    docs = docs.union(docs.filter("doc_id = 601"))
    placements = pack_documents(
        docs,
        (32, 64, 128),
        lambda length: 8 + length + length**2 / 512,
        pool_pieces=300,
    )
    sequences = assemble_sequences(docs, placements).collect()

    assert Counter(w for row in sequences for w in row.tokens) == Counter(
        split_words(" ".join([*texts[:-1], texts[601]]))
    )
    assert all(
        row.capacity == min(n for n in (32, 64, 128) if n >= len(row.tokens))
        for row in sequences
    )
    assert sum(len(row.tokens) for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )

    tokens_by_sequence = {row.sequence_id: row.tokens for row in sequences}
    chunks_by_copy = defaultdict(list)
    for row in placements.orderBy("start").collect():
        chunk = (
            tokens_by_sequence[row.sequence_id][row.offset : row.offset + row.length]
            if row.length
            else []
        )
        chunks_by_copy[row.doc_id, row["copy"]].append(chunk)
    assert len(chunks_by_copy) == len(texts) + 1
    for (doc_id, _), chunks in chunks_by_copy.items():
        assert sum(chunks, []) == split_words(texts[doc_id]) and all(
            len(full_chunk) == 128 for full_chunk in chunks[:-1]
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = documents(spark, ["a b c"] * 200).selectExpr(
        "nullif(doc_id, 7) AS doc_id", "text"
    )
    first_df, second_df = (
        pack_documents(docs.repartition(n), (8,), pool_pieces=50) for n in (1, 7)
    )

    assert (
        collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
        and first_df.count() == 200
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), lengths=())
