"""Toxicity filter tests. All insults and misspellings are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.llm import toxicity
from salescast.llm.lexicon import (
    STEM_MARKER,
    LexiconAutomaton,
    max_edit_distance,
    reads_as,
)
from salescast.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from salescast.runtime import create_literal_df
from tests.llm.corpus import documents, get_executed_plan, prose, with_clashing_columns
from tests.support import collect_sorted_rows

MODEL = ToxicityModel(
    ("nitwit", "blockhead", f"dolt{STEM_MARKER}"),
    ordinary_words=frozenset({"blackhead"}),
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(word, term):
    if term.endswith(STEM_MARKER):
        return int(sum(map(reads_as, word, term[:-1])) < len(term) - 1)
    prev_row, row = [], list(range(len(term) + 1))
    for i, char in enumerate(word):
        prev_prev_row = prev_row
        prev_row = row
        row = [i + 1]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (not reads_as(char, term_char)),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
            if (
                i
                and j
                and reads_as(char, term[j - 1])
                and reads_as(word[i - 1], term_char)
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


WORDS = st.text("abé", min_size=1, max_size=12)
STEMS = WORDS.map(lambda word: word + STEM_MARKER)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(WORDS | STEMS, max_size=8, unique=True), st.lists(WORDS), st.randoms())
def test_automaton_matches_reference_edit_distance(terms, words, rng):
    for term in terms * 5:
        chars = list(term.removesuffix(STEM_MARKER))
        for pos in rng.choices(range(len(chars) + 1), k=rng.randrange(4)):
            if rng.random() < 0.3:
                chars[pos : pos + 2] = chars[pos : pos + 2][::-1]
            else:
                chars[pos : pos + rng.randrange(2)] = rng.choice(
                    ["", "a", "z", "4", "*"]
                )
        words = [*words, "".join(chars)]
    lengths = np.array([len(word) for word in words], int)
    code_points = np.array([ord(char) for char in "".join(words)], int)
    term_indices, edits = LexiconAutomaton(terms).match(
        code_points, np.cumsum(lengths) - lengths, np.cumsum(lengths)
    )

    for word, *actual in zip(words, edits, term_indices, strict=True):
        candidates = [
            (distance, n)
            for n, term in enumerate(terms)
            if (distance := edit_distance(word, term)) <= max_edit_distance(term)
        ]
        assert tuple(actual) == min(candidates, default=(0, -1)), word


def test_flags_misspelled_abuse_but_not_quotations(spark):
    toxic_texts = [
        "🍾 You N1twit!",
        "What a bl*ckh*ad, you nittwit.",
        "You doltish nitwit",
    ]
    benign_texts = [
        'The witness said "you nitwit" and left.',
        "The word blockhead is an old insult.",
        "> you nitwit\nPlease stay polite.",
        "You have a blackhead on your nose.",
    ]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, toxic_texts + benign_texts)), MODEL
    )
    rows = scored_df.orderBy("doc_id").collect()

    assert [row.score >= THRESHOLD for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert [tuple(hit) for hit in rows[0].hits] == [
        (6, "n1twit", "nitwit", 0, toxicity.ADDRESSED)
    ]
    assert tuple(rows[1].hits[1]) == (
        22,
        "nittwit",
        "nitwit",
        1,
        toxicity.PER_EDIT * toxicity.ADDRESSED,
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_matches_obfuscated_repeated_and_transposed_characters(spark):
    model = ToxicityModel(("oaf", "loon", "sot", "nitwit"))
    expected_edits = {
        "o*f": 0,
        "0@f": 0,
        "\u043eaf": 0,
        "oaaaaf": 0,
        "l" + "o" * 100_000 + "n": 0,
        "niiitwit": 0,
        "nitiwt": 1,
    }
    benign_words = ["oak", "oaff", "lion", "507", "...", "ooo"]
    scored_df = score_toxicity(
        documents(
            spark, (f"... {word}!!!" for word in [*expected_edits, *benign_words])
        ),
        model,
    )
    hits = [
        [(hit.start, hit.word, hit.edits) for hit in row.hits]
        for row in scored_df.orderBy("doc_id").collect()
    ]

    assert hits == [[(4, word, edits)] for word, edits in expected_edits.items()] + [
        []
    ] * len(benign_words)


@pytest.mark.parametrize(
    ("before", "after", "weight"),
    [
        ("what a ", " it is", 1.0),
        ('"hello" to a ', ' and "bye"', 1.0),
        ("it's a ", ", isn't it", 1.0),
        ("a « vrai ", " » alors", toxicity.QUOTED),
        ("\"you're a ", '," they said', toxicity.QUOTED * toxicity.REPORTED),
        ("they said so.\nyou ", "", toxicity.ADDRESSED),
        pytest.param("«" * 1_000_000 + "» ", "", 1.0, id="endless quotes"),
    ],
)
def test_context_weights(before, after, weight):
    assert toxicity.context_weight(before, after) == weight


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark):
    long_text = prose(random.Random(0), 500_000)
    docs = with_clashing_columns(
        documents(
            spark,
            [None, "", "***", long_text, long_text + " you nitwit" * 8, "you nitwit"],
        )
    )
    non_toxic_df = drop_toxic(docs.union(docs.filter("doc_id IN (2, 5)")), MODEL)

    assert non_toxic_df.columns == docs.columns and collect_sorted_rows(
        non_toxic_df, "doc_id"
    ) == [(0,), (1,), (2,), (2,), (3,)]
    assert score_toxicity(docs.limit(0), MODEL).isEmpty()


def test_learns_words_and_stems_from_labels(spark):
    rng = random.Random(1)

    def make_text(doc_id):
        injected_words = (
            ["nitwit", f"zork{prose(rng, 1)}", f"zork{prose(rng, 1)}"]
            if doc_id % 5 == 0
            else ["nitwat"]
        )
        return " ".join([prose(rng, 30), *injected_words, prose(rng, 30)])

    docs = with_clashing_columns(documents(spark, map(make_text, range(400))))
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (201, None),
        (None, 1),
    ]
    model = fit_toxicity_model(docs, create_literal_df(spark, labels, LABELS_SCHEMA))

    assert {"nitwit", f"zork{STEM_MARKER}"} <= set(
        model.terms
    ) and "nitwat" in model.ordinary_words
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(400) if n % 5
    ]


def test_uses_only_seed_terms_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, []),
        create_literal_df(spark, [], LABELS_SCHEMA),
        seed_terms=["Nitwit"],
    )

    assert model == ToxicityModel(("nitwit",))
    assert (
        score_toxicity(documents(spark, ["you nitwit"]), ToxicityModel(()))
        .first()
        .score
        < 0.01
    )
