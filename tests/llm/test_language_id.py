import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from salescast.llm.language_id import fit_language_model, identify_languages
from salescast.runtime import create_literal_df
from tests.llm.corpus import documents, get_executed_plan, prose, with_clashing_columns
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcde", "bb": "cdefé", "cc": "aefgß"}
LABELLED_SCHEMA = "lang string, text string"
MIN_FREQUENCY = 1e-3


def features(word, order):
    padded = f" {word} "
    ngrams = [padded[start : start + order] for start in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def reference_identify_languages(training, texts):
    counts = defaultdict(Counter)
    for lang, text in training:
        for order in range(4):
            counts[lang, order].update(
                feature for word in text.split() for feature in features(word, order)
            )
    freq_ratios = {
        key: {f: counter[f] / counter.total() / MIN_FREQUENCY for f in counter}
        for key, counter in counts.items()
    }
    scores = {
        key: {f: math.log(2 * ratio) for f, ratio in ratios.items() if ratio >= 1}
        for key, ratios in freq_ratios.items()
    }

    def score_word(word, lang):
        for order in (0, 3, 2, 1):
            if known_features := [
                f
                for f in features(word, order)
                if any(f in scores[candidate, order] for candidate in ALPHABETS)
            ]:
                return fmean(
                    scores[lang, order].get(feature, 0) for feature in known_features
                )
        return 0

    for text in texts:
        words = re.findall(r"[^\W\d_]+", text.lower())
        totals = {
            lang: sum(score_word(word, lang) for word in words) for lang in ALPHABETS
        }
        best_lang = max(totals, key=totals.get)
        yield best_lang, 1 / sum(
            math.exp((total - totals[best_lang]) / math.sqrt(len(words) + 1))
            for total in totals.values()
        )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (lang, prose(rng, 1500 - 400 * n, alphabet))
        for n, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    docs = create_literal_df(
        spark,
        [*training, (None, "zzz " * 9000), ("aa", None), ("dd", "123")],
        LABELLED_SCHEMA,
    )
    return fit_language_model(
        with_clashing_columns(docs), longest_ngram=3, min_frequency=MIN_FREQUENCY
    )


def test_scores_match_reference_backoff_model(spark, training, model):
    rng = random.Random(1)
    texts = [
        prose(rng, rng.randint(1, 4), "abcdefgéßzA,") + " ab" for _ in range(300)
    ] + [training[2][1][:30]]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, texts)), model
    )
    _, languages, scores = zip(*collect_sorted_rows(predictions_df), strict=True)
    expected_languages, expected_scores = zip(
        *reference_identify_languages(training, texts), strict=True
    )

    assert languages == expected_languages and scores == pytest.approx(
        expected_scores, abs=1e-5
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_handles_edge_case_texts(spark, model):
    long_mixed_text = (
        prose(random.Random(2), 100_000, ALPHABETS["aa"]) + " " + "gß" * 3_000_000
    )
    docs = documents(spark, [None, "", "12 \u0301 🍾", "中文", long_mixed_text])

    assert model.languages == ("aa", "bb", "cc")
    assert collect_sorted_rows(
        identify_languages(docs.union(docs.limit(1)), model)
    ) == [
        *((doc_id, "und", 0.0) for doc_id in (0, 0, 1, 2)),
        (3, "aa", pytest.approx(1 / 3)),
        (4, "cc", 1.0),
    ]
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))

    assert collect_sorted_rows(
        identify_languages(documents(spark, ["abc"]), model)
    ) == [(0, "und", 0.0)]


def test_rejects_model_exceeding_size_limit(spark, training):
    with pytest.raises(ValueError, match="raise min_frequency"):
        fit_language_model(
            create_literal_df(spark, training, LABELLED_SCHEMA), max_model_bytes=1000
        )
