"""Toxicity scoring with fuzzy lexicon matching and context-weighted hits.

The lexicon is learned from labelled documents and holds the words and stems that are far more frequent in toxic ones.
A Levenshtein automaton (see ``lexicon``) matches them even when misspelled, obfuscated or elongated. Each hit is
weighted by its context: lower in quotes or reported speech, higher when directed at the reader. A logistic regression
model converts a text's hits into its score.
"""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.batches import as_lists, as_struct, map_texts
from salescast.llm.lexicon import STEM_MARKER, LexiconAutomaton
from salescast.llm.sampling import labelled_sample
from salescast.llm.staging import stage

THRESHOLD = 0.7

# Between two letters, these characters count as a masked letter rather than a word boundary.
MASKING_CHARS = "*@$!"
STEM_LENGTHS = (4, 8)
# A term must be this many times more frequent in toxic text, and among the top terms of at least one toxic document.
MIN_RATE_RATIO, VOTES_PER_DOCUMENT = 20, 6
# Cap counts so that a single repetitive document cannot make a term significant.
MAX_COUNT_PER_DOCUMENT = 3

# Maximum size of the context window on each side of a hit, in words and in characters.
CONTEXT_WORDS, CONTEXT_CHARS = 8, 200
PASSAGE_WORDS = 200
PER_EDIT = 0.75
QUOTED = 0.25
REPORTED = 0.4
ADDRESSED = 1.5
# English, German, French and Spanish cue words for reported or discussed speech, and for second-person address.
_REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(?:said|says|saying|wrote|writes|called|calling|calls|quoted?|words?|terms?|slurs?|insults?|reported"
    r"|sagte|schrieb|nannte|wort|begriff|dit|écrit|traité|mots?|terme|dijo|escribió|llamó|palabras?|término)\b"
)
_SECOND_PERSON_PATTERN = re.compile(
    r"\b(?:you|your|yourself|bist|dich|dir|dein|tu|toi|vous|tú|eres|usted)\b"
)
_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\w)["'‘“](?=\w|$)|[„«])(?:[^"'’”“»]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE = re.compile(r"""["'’”“»](?!\w)""")

_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}]++(?:[{MASKING_CHARS}][\p{{L}}\p{{M}}\p{{N}}]++)*+"
_HIT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "weight": pa.float64(),
    }
)
_EVIDENCE_SCHEMA = (
    "hits array<struct<start: int, word: string, term: string, edits: int, weight: double>>, "
    "peak double, density double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lower-case ``terms``, an allowlist of ``ordinary_words`` that would be false fuzzy matches, and
    the logistic regression ``weights``: intercept, peak passage weight and hit density.
    """

    terms: tuple[str, ...]
    ordinary_words: frozenset[str] = frozenset()
    weights: tuple[float, float, float] = (-5.0, 3.0, 3.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_documents: int = 10_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_documents`` documents that appear in ``labels`` (``doc_id, toxic``).

    The lexicon contains ``seed_terms`` plus up to ``max_terms`` learned terms. Nothing is learned unless both classes
    are present.
    """
    sample = labelled_sample(docs, labels, "toxic", max_documents)
    terms = dict.fromkeys(
        [*(term.lower() for term in seed_terms), *_learn_terms(sample, max_terms)]
    )
    model = ToxicityModel(tuple(terms))
    model = replace(
        model, ordinary_words=_learn_benign_words(sample, model, 100 * max_terms)
    )
    rows = (
        sample.select("label", _evidence(model).alias("evidence"))
        .select("label", *_features("evidence"))
        .collect()
    )
    return replace(
        model,
        weights=_fit_logistic(
            np.array(sorted(rows), float).reshape(-1, 4), model.weights
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the lexicon ``hits`` for each input row, without a shuffle.

    Each hit has its ``start`` offset in code points, the ``word``, the matched ``term``, their edit distance
    (``edits``) and its context ``weight``. Ties between terms go to the earlier one. Plain numbers never match, and
    texts are never truncated. Null and empty texts have no hits and score as clean text. Empty input returns no rows.
    """
    with_evidence = docs.select("doc_id", _evidence(model).alias("evidence"))
    return with_evidence.select("doc_id", _score(model).alias("score"), "evidence.hits")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    with_evidence = docs.select(
        F.struct("*").alias("row"), _evidence(model).alias("evidence")
    )
    return with_evidence.filter(_score(model) < threshold).select("row.*")


def context_weight(before: str, after: str) -> float:
    """Return the weight of a hit, given the lower-case text immediately before and after it."""
    before = before[-CONTEXT_CHARS:].rpartition("\n")[2]
    after = after[:CONTEXT_CHARS].partition("\n")[0]
    is_quoted = before.startswith(">") or (
        _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.search(after)
    )
    is_reported = _REPORTED_SPEECH_PATTERN.search(before) or (
        is_quoted and _REPORTED_SPEECH_PATTERN.search(after)
    )
    if not is_quoted and not is_reported:
        return ADDRESSED if _SECOND_PERSON_PATTERN.search(before) else 1.0
    return (QUOTED if is_quoted else 1.0) * (REPORTED if is_reported else 1.0)


def _evidence(model: ToxicityModel) -> Column:
    """Return a struct of the text's ``hits``, ``peak`` passage weight and ``density`` (weight per 100 words)."""
    automaton = LexiconAutomaton(model.terms)

    def extract_evidence(texts: pa.Array) -> pa.Array:
        lower_texts = pc.utf8_lower(texts).to_pylist()
        char_offsets = np.cumsum([0, *(len(text) + 1 for text in lower_texts)])
        code_points = np.frombuffer(
            "\n".join(lower_texts).encode("utf-32-le"), np.uint32
        )
        starts, ends = _word_bounds(code_points)
        word_offsets = np.searchsorted(starts, char_offsets)
        term_ids, edits = automaton.match_stretched(code_points, starts, ends)

        hits, row_indices, positions = [], [], []
        match_indices = np.flatnonzero(term_ids >= 0)
        for word_idx, row_idx in zip(
            match_indices.tolist(),
            (np.searchsorted(word_offsets, match_indices, "right") - 1).tolist(),
        ):
            text, offset = lower_texts[row_idx], char_offsets[row_idx]
            start = starts[word_idx] - offset
            end = ends[word_idx] - offset
            if text[start:end] in model.ordinary_words or text[start:end].isdigit():
                continue
            context_start = (
                starts[word_idx - CONTEXT_WORDS] - offset
                if word_idx - CONTEXT_WORDS > word_offsets[row_idx]
                else 0
            )
            context_end = (
                starts[word_idx + CONTEXT_WORDS] - offset
                if word_idx + CONTEXT_WORDS < word_offsets[row_idx + 1]
                else None
            )
            weight = PER_EDIT ** edits[word_idx] * context_weight(
                text[context_start:start], text[end:context_end]
            )
            hits.append(
                (
                    start,
                    text[start:end],
                    model.terms[term_ids[word_idx]],
                    edits[word_idx],
                    weight,
                )
            )
            row_indices.append(row_idx)
            positions.append(word_idx + row_idx * PASSAGE_WORDS)

        row_indices = np.array(row_indices, int)
        positions = np.array(positions, int)
        weights = np.array([hit[-1] for hit in hits])
        # Use fixed-point integers so that a text's sums do not depend on the preceding texts in the batch.
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.rint(weights * 1e6).astype(np.int64))]
        )
        peaks = np.zeros(len(texts))
        np.maximum.at(
            peaks,
            row_indices,
            (
                prefix_sums[np.searchsorted(positions, positions + PASSAGE_WORDS)]
                - prefix_sums[:-1]
            )
            / 1e6,
        )
        return as_struct(
            hits=as_lists(
                pa.array(hits, _HIT_TYPE),
                np.bincount(row_indices, minlength=len(texts)),
            ),
            peak=peaks,
            density=100
            * np.bincount(row_indices, weights, len(texts))
            / (np.diff(word_offsets) + 2 * CONTEXT_WORDS),
        )

    return map_texts("text", extract_evidence, _EVIDENCE_SCHEMA)


def _word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, as defined by ``_WORD``."""
    is_word_char = np.bincount(code_points) > 0
    for code_point in np.flatnonzero(is_word_char):
        is_word_char[code_point] = unicodedata.category(chr(code_point))[0] in "LMN"
    in_word = np.pad(is_word_char[code_points], 1)
    gaps = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:])
    in_word[
        gaps[np.isin(code_points[gaps], [ord(char) for char in MASKING_CHARS])] + 1
    ] = True
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def _features(evidence_col: str) -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p(f"{evidence_col}.peak"),
        F.log1p(f"{evidence_col}.density"),
    ]


def _score(model: ToxicityModel) -> Column:
    return 1 / (
        1
        + F.exp(
            -sum(
                weight * feature
                for weight, feature in zip(model.weights, _features("evidence"))
            )
        )
    )


def _learn_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems associated with toxic documents, by descending strength.

    A heavily duplicated toxic text makes all its rare words look significant. Each toxic document therefore
    contributes only its top-ranked terms, and the rest are dropped as redundant.
    """
    candidates = _significant_terms(sample, 20 * max_terms)
    sort_order = [F.desc("strength"), F.length("term"), "term"]
    doc_terms = _term_counts(sample.filter("label")).join(
        F.broadcast(candidates), "term"
    )
    ranked = doc_terms.withColumn(
        "rank", F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_order))
    )
    top_terms = (
        ranked.filter(F.col("rank") <= VOTES_PER_DOCUMENT)
        .select("term", "strength")
        .distinct()
    )
    return [
        row.term for row in top_terms.orderBy(*sort_order).limit(max_terms).collect()
    ]


def _term_counts(sample: DataFrame) -> DataFrame:
    """Return the capped ``count`` per document and word or stem, with the min and max code point following a stem."""
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)).alias(
        "word"
    )
    word_counts = (
        sample.repartition("doc_id")
        .select("doc_id", "label", word)
        .groupBy("doc_id", "label", "word")
        .count()
    )
    min_length, max_length = STEM_LENGTHS
    stem_length = F.col("cut")
    terms = (
        word_counts.withColumn(
            "cut", F.explode(F.lit([0, *range(min_length, max_length + 1)]))
        )
        .filter(stem_length <= F.length("word"))
        .withColumn(
            "term",
            F.when(
                stem_length > 0,
                F.concat(F.left("word", stem_length), F.lit(STEM_MARKER)),
            ).otherwise(F.col("word")),
        )
        .withColumn("next", F.ascii(F.substr("word", stem_length + 1, F.lit(1))))
    )
    return terms.groupBy("doc_id", "label", "term").agg(
        F.least(F.sum("count"), F.lit(MAX_COUNT_PER_DOCUMENT)).alias("count"),
        F.min("next").alias("least_next"),
        F.max("next").alias("greatest_next"),
    )


def _significant_terms(sample: DataFrame, limit: int) -> DataFrame:
    """Return terms whose log-likelihood ratio (``strength``) is significant after correcting for multiple testing.

    A stem is kept only if it has several continuations in toxic text; otherwise a longer stem or whole word covers it.
    """
    is_toxic = F.col("label")
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    is_branching = F.min(F.when(is_toxic, F.col("least_next"))) < F.max(
        F.when(is_toxic, F.col("greatest_next"))
    )
    counts = stage(
        _term_counts(sample)
        .groupBy("term")
        .agg(
            F.sum(F.when(is_toxic, F.col("count")).otherwise(0)).alias("toxic"),
            F.sum(F.when(is_toxic, 0).otherwise(F.col("count"))).alias("clean"),
            is_branching.alias("branches"),
        )
    )
    num_terms, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum(toxic_count), F.sum(clean_count)
    ).first()
    if not total_toxic or not total_clean:
        return counts.limit(0).select("term", F.lit(0.0).alias("strength"))

    def llr_component(count: Column, total: int) -> Column:
        return F.when(
            count > 0,
            count
            * F.log(
                count
                / (toxic_count + clean_count)
                * (total_toxic + total_clean)
                / total
            ),
        ).otherwise(0)

    overrepresented = counts.filter(
        toxic_count / total_toxic >= MIN_RATE_RATIO * clean_count / total_clean
    )
    candidates = overrepresented.filter(
        F.col("branches") | ~F.col("term").endswith(STEM_MARKER)
    )
    scored = candidates.select(
        "term",
        (
            llr_component(toxic_count, total_toxic)
            + llr_component(clean_count, total_clean)
        ).alias("strength"),
    )
    return (
        scored.filter(F.col("strength") >= float(np.log(num_terms)))
        .orderBy(F.desc("strength"), "term")
        .limit(limit)
    )


def _learn_benign_words(
    sample: DataFrame, model: ToxicityModel, limit: int
) -> frozenset[str]:
    """Return fuzzy-matched words found in at least two clean documents, and in more clean than toxic ones."""
    with_evidence = sample.select("doc_id", "label", _evidence(model).alias("evidence"))
    is_exact_match = (F.col("edits") == 0) & F.col("word").startswith(
        F.replace("term", F.lit(STEM_MARKER))
    )
    fuzzy_hits = with_evidence.select(
        "doc_id", "label", F.inline("evidence.hits")
    ).filter(~is_exact_match)
    by_word = fuzzy_hits.select("doc_id", "label", "word").distinct().groupBy("word")
    doc_counts = by_word.agg(
        F.count_if(~F.col("label")).alias("clean"), F.count_if("label").alias("toxic")
    )
    benign_words = doc_counts.filter(F.col("clean") > F.greatest("toxic", F.lit(1)))
    return frozenset(
        row.word
        for row in benign_words.orderBy(F.desc("clean"), "word").limit(limit).collect()
    )


def _fit_logistic(
    rows: np.ndarray, prior: Sequence[float], precision: float = 0.1
) -> tuple[float, ...]:
    """Fit a logistic regression to ``(label, *features)`` rows by Newton's method, with a Gaussian prior.

    Returns the prior mean unless both classes are present.
    """
    labels, features, prior = rows[:, 0], rows[:, 1:], np.array(prior)
    if len(set(labels)) < 2:
        return tuple(prior.tolist())

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (np.logaddexp(0, margins) - labels * margins).sum() + precision / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = prior
    while True:
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probabilities - labels) + precision * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + precision * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-9:
            return tuple(weights.tolist())
        weights = next_weights
