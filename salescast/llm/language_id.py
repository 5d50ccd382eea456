"""Language identification that scores words first and backs off to character n-grams (HeLI: Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of
its longest character n-grams, backing off to shorter ones if none is known. The predicted language is the one with
the highest total score over all words in the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.batches import (
    to_arrow_text,
    as_numpy,
    as_struct,
    chunk_slices,
    map_texts,
    split_words,
)
from salescast.llm.staging import stage

UNDETERMINED = "und"
# Longer runs of letters, as in scripts without spaces, are split into multiple words.
MAX_WORD_LENGTH = 32
_WORD_ORDER = 0


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Per-language log frequencies of words or n-grams, relative to the baseline for an unseen feature."""

    features: pa.Array
    scores: np.ndarray

    def look_up(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the in-vocabulary ``features`` and the scores of those features."""
        indices = pc.index_in(features, self.features)
        return as_numpy(indices.is_valid()), self.scores[as_numpy(indices.drop_null())]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Frequency tables for ``words`` and ``ngrams`` (unigrams first), with ``languages`` by descending word count."""

    languages: tuple[str, ...]
    words: FrequencyTable
    ngrams: tuple[FrequencyTable, ...]


def fit_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    min_frequency: float = 2e-6,
    max_model_bytes: int = 2**28,
) -> LanguageModel:
    """Fit word and n-gram frequencies on the full text of every row with a ``lang``, including duplicate rows.

    Each language keeps features with a relative frequency of at least ``min_frequency``, which caps each of its tables
    at ``1 / min_frequency`` entries. Rarer words are scored by their n-grams. A model above ``max_model_bytes`` raises
    ``ValueError`` before it is collected. If no labelled text contains letters, the model has no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), to_arrow_text("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, feature string, count long"
    )
    words = stage(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    counts = words.withColumn("order", F.lit(_WORD_ORDER)).unionByName(
        stage(_count_ngrams(words, longest_ngram))
    )

    totals = stage(counts.groupBy("lang", "order").agg(F.sum("count").alias("total")))
    frequency = F.col("count") / F.col("total")
    frequent = counts.join(totals, ["lang", "order"]).filter(frequency >= min_frequency)
    scored = stage(
        frequent.select(
            "order",
            "feature",
            "lang",
            F.log(frequency / (min_frequency / 2)).alias("score"),
        )
    )

    num_features, num_languages = scored.agg(
        F.count("*"), F.count_distinct("lang")
    ).first()
    if num_features * 4 * (num_languages + MAX_WORD_LENGTH) > max_model_bytes:
        raise ValueError(
            f"{num_features} features in {num_languages} languages are too many; raise min_frequency"
        )
    word_totals = totals.filter(F.col("order") == _WORD_ORDER).collect()
    languages = tuple(
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    )
    rows = scored.toArrow()
    tables = [
        _table(rows.filter(pc.field("order") == order), languages)
        for order in range(longest_ngram + 1)
    ]
    return LanguageModel(languages, tables[_WORD_ORDER], tuple(tables[1:]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each input row, scoring its full text without a shuffle.

    ``score`` is the softmax confidence, from 0 to 1. Ties, as in an unknown script, go to the language with the most
    training text. Null texts and texts without letters get ``und`` with a score of 0, as does every text if the model
    has no languages. Empty input returns no rows.
    """
    prediction = map_texts(
        "text", lambda texts: _predict(texts, model), "lang_pred string, score double"
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    return split_words(
        pc.replace_substring_regex(normalized, f"[^ ]{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for languages, texts in (batch.columns for batch in batches):
        for chunk in chunk_slices(texts):
            words, text_indices = _tokenize_words(texts[chunk])
            pairs = pa.table(
                {
                    "lang": languages[chunk].dictionary_encode().take(text_indices),
                    "feature": words,
                }
            )
            counts = pairs.group_by(["lang", "feature"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            decoded_columns = {
                name: counts[name].cast(texts.type) for name in ("lang", "feature")
            }
            yield from pa.table(
                decoded_columns | {"count": counts["count_all"]}
            ).to_batches()


def _count_ngrams(words: DataFrame, max_order: int) -> DataFrame:
    """Count the longest n-gram at each position of each distinct word, then derive shorter n-grams as prefixes."""
    padded = words.select(
        "lang", "count", F.concat(F.lit(" "), "feature", F.lit(" ")).alias("word")
    )
    positions = padded.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("word")))
    )
    windows = positions.groupBy(
        "lang", F.substr("word", "place", F.lit(max_order)).alias("window")
    ).sum("count")
    windows_by_order = windows.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.length("window")))
    )
    ngrams = windows_by_order.groupBy(
        "lang", "order", F.left("window", "order").alias("feature")
    )
    return ngrams.agg(F.sum("sum(count)").alias("count")).filter(
        F.col("feature") != " "
    )


def _table(rows: pa.Table, languages: tuple[str, ...]) -> FrequencyTable:
    features = rows["feature"].combine_chunks().dictionary_encode()
    language_indices = pc.index_in(
        rows["lang"].combine_chunks(), pa.array(languages, pa.string())
    )
    scores = np.zeros((len(features.dictionary), len(languages)), np.float32)
    scores[as_numpy(features.indices), as_numpy(language_indices)] = rows[
        "score"
    ].to_numpy()
    return FrequencyTable(features.dictionary, scores)


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    if not model.languages:
        return as_struct(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    words, text_indices = _tokenize_words(texts)
    scores_by_language = (
        scores[as_numpy(words.indices)]
        for scores in _word_scores(words.dictionary, model).T
    )
    sums = _sum_by_group(scores_by_language, text_indices, len(texts))
    # Words are not independent evidence, so logits grow only with the square root of the word count.
    logits = (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(
        np.bincount(text_indices, None, len(texts)) + 1
    )[:, None]
    has_letter = as_numpy(pc.match_substring_regex(texts, r"\pL"))
    label_indices = np.where(has_letter, sums.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED])
    return as_struct(
        lang_pred=labels.take(label_indices),
        score=has_letter / np.exp(logits).sum(axis=1),
    )


def _word_scores(words: pa.Array, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    known, known_scores = model.words.look_up(words)
    scores[known] = known_scores
    unscored = np.flatnonzero(~known)
    for order, table in reversed(list(enumerate(model.ngrams, start=1))):
        ngrams, word_ids = _ngrams(words.take(unscored), order)
        known, known_scores = table.look_up(ngrams)
        hits = np.bincount(word_ids[known], None, len(unscored))
        scores[unscored] = (
            _sum_by_group(known_scores.T, word_ids[known], len(unscored))
            / np.maximum(hits, 1)[:, None]
        )
        unscored = unscored[hits == 0]
    return scores


def _ngrams(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pad each word with a space on both sides and return all character n-grams with their word indices."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    suffixes = pc.binary_join_element_wise(space, words, space, separator)
    rows = np.arange(len(words))
    ngrams, word_ids = [words[:0]], [rows[:0]]
    while len(rows):
        long_enough = as_numpy(pc.utf8_length(suffixes)) >= order
        suffixes = suffixes.filter(long_enough)
        rows = rows[long_enough]
        ngrams.append(pc.utf8_slice_codeunits(suffixes, 0, order))
        word_ids.append(rows)
        suffixes = pc.utf8_slice_codeunits(suffixes, 1)
    return pa.concat_arrays(ngrams), np.concatenate(word_ids)


def _sum_by_group(
    columns: Iterable[np.ndarray], group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in columns]
    )
