import itertools
import random
from collections import Counter

import numpy as np
import pytest

from salescast.llm.line_crf import UNLABELLED, LineCrf
from salescast.llm.quality import PRIOR_MODEL, fit_line_model, assess_quality
from salescast.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def figures_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é#",
        "🍾",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
        "<|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(500)]
    phrase = prose(rng, 9)
    long_text = prose(rng, 500_000)
    texts += [
        None,
        "",
        " \n \n",
        "x " * 8,
        "x " * 9,
        f"{phrase} {prose(rng, 42)} {phrase}",
        f"{phrase}\n{long_text}\n{phrase}",
    ]
    quality_df = assess_quality(with_clashing_columns(documents(spark, texts)))

    assert [
        row[1:] for row in collect_sorted_rows(quality_df, "doc_id", *METRIC_COLUMNS)
    ] == list(map(figures_by_hand, texts))
    assert quality_df.filter(
        "base_failed AND kept"
    ).isEmpty() and "Exchange" not in get_executed_plan(quality_df)


def test_content_share_determines_whether_document_is_kept(spark):
    rng = random.Random(1)
    menu = "\n".join(" | ".join(prose(rng, 4).title().split()) for _ in range(3))
    article = f"{prose(rng, 40)}.\nIndeed\n{prose(rng, 40)}."
    page = f"{menu}\nHome\n> {prose(rng, 1)} >\n{article}\n\nCopyright 2024, all rights reserved."
    docs = documents(spark, [page, f"{menu}\n{prose(rng, 10)}."])
    rows = assess_quality(docs.union(docs.limit(1))).orderBy("doc_id").collect()

    assert rows[0] == rows[1] and (rows[0].kept, rows[0].content) == (True, article)
    assert (rows[2].kept, rows[2].base_failed) == (False, False) and 0 < rows[
        2
    ].content_share < 0.5


def test_trained_model_rejects_low_quality_text_accepted_by_prior(spark):
    rng = random.Random(2)
    texts = [
        "\n".join(prose(rng, 15) + "." * (n % 2) for _ in range(4)) for n in range(200)
    ]
    texts = [text if n % 2 else text.title() for n, text in enumerate(texts)]
    docs = documents(spark, [*texts, None, ""])
    labels = [(n, n % 2) for n in range(100)] + [
        (200, 1),
        (201, 0),
        (100, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_line_model(
        docs, create_literal_df(spark, labels, "doc_id bigint, quality int")
    )

    held_out_df = docs.filter("doc_id BETWEEN 100 AND 199")
    assert collect_sorted_rows(
        assess_quality(held_out_df, model), "doc_id", "kept"
    ) == [(n, n % 2 == 1) for n in range(100, 200)]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    labels = create_literal_df(spark, [], "doc_id bigint, quality int")

    assert (
        fit_line_model(docs, labels) is PRIOR_MODEL and assess_quality(docs).isEmpty()
    )


def path_score(crf, scores, states):
    return np.dot(scores, states) + sum(
        crf.transitions[int(a), int(b)] for a, b in itertools.pairwise(states)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 3, 8] * 20:
        crf, scores = (
            LineCrf(np.zeros(1), rng.normal(size=(2, 2))),
            rng.normal(size=length).tolist(),
        )
        best_path = max(
            itertools.product([False, True], repeat=length),
            key=lambda path: path_score(crf, scores, path),
        )
        assert crf.viterbi(scores) == list(best_path)
    assert LineCrf(np.zeros(1), np.zeros((2, 2))).viterbi([0.0, 0.0]) == [True, True]


def test_fit_recovers_crf_parameters_from_partial_labels():
    rng = np.random.default_rng(0)
    true_crf = LineCrf(np.array([2.0, -1.0]), np.array([[0.6, -0.6], [-0.6, 0.6]]))
    features = [rng.normal(size=(1 + n % 5, 2)) for n in range(2500)]
    labels = []
    for sequence in features:
        paths = np.array(list(itertools.product([0, 1], repeat=len(sequence))))
        potentials = np.exp(
            [path_score(true_crf, sequence @ true_crf.weights, path) for path in paths]
        )
        labels.append(
            np.where(
                rng.random(len(sequence)) < 0.2,
                UNLABELLED,
                rng.choice(paths, p=potentials / potentials.sum()),
            )
        )
    fitted_crf = LineCrf(np.zeros(2), np.zeros((2, 2))).refitted(features, labels)

    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.15)
    assert fitted_crf.transitions == pytest.approx(true_crf.transitions, abs=0.15)
