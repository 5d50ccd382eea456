import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.llm import jaccard_join
from salescast.llm.components import connected_components
from salescast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from salescast.llm.prefix_tree import OrderedSets, build_tree, similar_sets
from salescast.runtime import create_literal_df
from tests.llm.corpus import documents, prose, with_clashing_columns, split_words
from tests.support import collect_sorted_rows


def brute_force_jaccard_join(texts, ngram, percent):
    """Compute the expected join output by comparing all pairs of shingle sets."""
    tokenized = [
        split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    sets = [
        (
            {tuple(w[n : n + ngram]) for n in range(max(len(w) - ngram + 1, 1))}
            if w
            else set()
        )
        for w in tokenized
    ]
    neighbours = [
        [
            j
            for j, right in enumerate(sets)
            if i != j
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for i, left in enumerate(sets)
    ]
    components = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack.extend(neighbours[node])
    return [
        (n, len(sets[n]), components[n], len(neighbours[n])) for n in range(len(sets))
    ]


def make_near_duplicate_corpus(seed):
    """Generate texts with chained edits, exact duplicates, two page templates, a shared passage and short edge cases."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    template = prose(rng, 150)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(30)] + [
        prose(rng, 80, "ab") for _ in range(10)
    ]
    for _ in range(150):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["x", "y"], k=rng.randrange(2)
            )
        texts.append(" ".join(words))
    texts += [f"{passage} {prose(rng, count)}" for count in range(40)]
    texts += [f"{template} {prose(rng, count)}" for count in (1, 30) for _ in range(15)]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("ngram", "percent", "block_paths"), [(3, 90, 512), (5, 80, 3), (1, 50, 16)]
)
def test_join_matches_brute_force(spark, ngram, percent, block_paths):
    texts = make_near_duplicate_corpus(seed=percent)
    components_df = jaccard_components(
        with_clashing_columns(documents(spark, texts)), ngram, percent, block_paths
    )

    assert collect_sorted_rows(components_df) == brute_force_jaccard_join(
        texts, ngram, percent
    )


def test_components_are_unchanged_without_link_counts(spark):
    texts = make_near_duplicate_corpus(seed=7)
    components_df = jaccard_components(
        documents(spark, texts), ngram=2, percent=70, block_paths=3, count_links=False
    )

    assert collect_sorted_rows(components_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, 2, 70)
    ]


def make_edited_copies(edit_counts):
    """Return one copy of a 400-word text per edit count, with that many words replaced."""
    rng = random.Random(3)
    original = prose(rng, 400).split()
    edits = [rng.sample(range(400), count) for count in edit_counts]
    return [
        " ".join(
            "changed" if pos in positions else word for pos, word in enumerate(original)
        )
        for positions in edits
    ]


@pytest.fixture
def searched_paths(spark, monkeypatch):
    """Return an accumulator that counts the paths received by all search tasks."""
    path_count = spark.sparkContext.accumulator(0)
    original_search = jaccard_join._search_cell

    def count_and_search(cell, percent):
        path_count.add(len(cell))
        return original_search(cell, percent)

    monkeypatch.setattr(jaccard_join, "_search_cell", count_and_search)
    return path_count


def test_connects_loose_cluster_without_all_pairs_comparison(spark, searched_paths):
    # Two texts with five edits each match only by chance, and a text with twenty edits matches nothing.
    texts = make_edited_copies([4] * 230 + [5] * 3 + [20] * 2)
    components_df = jaccard_components(
        documents(spark, texts), block_paths=8, count_links=False
    )

    assert collect_sorted_rows(components_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, 5, 80)
    ]
    # Comparing all pairs of the cluster's 30 blocks would replicate each path to 30 tasks per leading element.
    assert 0 < searched_paths.value < 10 * len(texts)


def test_counts_near_duplicate_links_exactly_without_all_pairs_comparison(
    spark, searched_paths
):
    texts = make_edited_copies([2] * 200 + [6, 7])

    assert collect_sorted_rows(
        jaccard_components(documents(spark, texts), block_paths=4)
    ) == brute_force_jaccard_join(texts, 5, 80)
    # Comparing all pairs of the cluster's 50 blocks would replicate each path to 50 tasks.
    assert 0 < searched_paths.value < 8 * len(texts)


def test_keeps_one_document_per_component_without_truncating_long_texts(spark):
    rng = random.Random(1)
    long_text = prose(rng, 100_000)
    short_text = prose(rng, 14)
    # The second and third texts share 8 and 7 of the first's 10 shingles, so only the second meets the 80% threshold.
    boundary_texts = [
        short_text,
        short_text.rsplit(" ", 2)[0],
        short_text.split(" ", 3)[3],
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                long_text,
                f"{long_text} end",
                f"{long_text} {prose(rng, 40_000)}",
                *boundary_texts,
            ],
        )
    )
    null_id_df = docs.filter("doc_id = 3").withColumn("doc_id", docs["doc_id"] + None)
    deduplicated_df = drop_near_duplicates(
        docs.union(docs.filter("doc_id IN (3, 4)")).union(null_id_df)
    )

    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (0,),
        (2,),
        (3,),
        (3,),
        (5,),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        jaccard_components(documents(spark, []), percent=0)


SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=300, deadline=None, database=None)
@given(SETS, SETS, st.sets(st.integers(0, 9)), st.sampled_from([30, 50, 80, 100]))
def test_prefix_tree_search_matches_brute_force(
    indexed, probes, owned_elements, percent
):
    def to_ordered_sets(sets):
        return OrderedSets(
            [np.array(sorted(s)) for s, _ in sets],
            np.array([len(s) + n_unique for s, n_unique in sets]),
        )

    results = similar_sets(
        to_ordered_sets(indexed),
        to_ordered_sets(probes),
        np.array(sorted(owned_elements)),
        percent,
    )

    assert sorted(
        (member, probe) for member, matches in results for probe in matches
    ) == [
        (i, j)
        for i, (left, left_unique) in enumerate(indexed)
        for j, (right, right_unique) in enumerate(probes)
        if 100 * len(left & right)
        >= percent * (len(left | right) + left_unique + right_unique)
        and min(left & right) in owned_elements
    ]


def test_prefix_tree_shares_common_prefix_nodes():
    root = build_tree(
        OrderedSets(
            [np.array(s) for s in ([1, 2, 3, 4], [1, 2], [1, 2, 5])],
            np.array([4, 3, 3]),
        )
    )

    assert (
        root.run.tolist(),
        root.members.tolist(),
        root.remaining,
        root.least_size,
    ) == ([1, 2], [1], 4, 3)
    assert sorted(child.run.tolist() for child in root.children) == [[3, 4], [5]]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )

    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 24)
    ] + [(node, 100) for node in range(101, 201)]
