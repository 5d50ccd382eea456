"""Quality filtering by line classification: keep documents with a high enough share of content versus boilerplate.

Each line gets a few layout features, and Viterbi decoding of a conditional random field (``line_crf``) labels the
lines of a text jointly, so a short line within prose can be classified differently from one within a menu. Two base
rules, on length and repetition, take precedence over the CRF's predictions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.batches import (
    as_lists,
    as_numpy,
    as_struct,
    map_texts,
    split_words,
    window_hashes,
)
from salescast.llm.columns import MARKUP_SYMBOL, null_to_empty
from salescast.llm.line_crf import BOILERPLATE, CONTENT, UNLABELLED, LineCrf
from salescast.llm.sampling import labelled_sample

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
TRAINING_SEQUENCE_LINES = 16

# Feature weights before training; positive values favour content. Plural names are fractions of the line's words.
PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_length": 0.8,
    "ends_sentence": 1.5,
    "is_repeat": -6.0,
    "is_notice": -6.0,
    "is_at_edge": -0.3,
    "marked_words": -6.0,
    "letterless_words": -4.0,
    "capitalised_words": -1.5,
    "stuttered_words": -6.0,
    "links": -4.0,
}
PRIOR_MODEL = LineCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.75, -0.75], [-0.75, 0.75]])
)

_NOTICE_PATTERN = (
    r"(?i)©|\b(copyright|all rights reserved|licen[cs]ed?|cookies|privacy policy|terms of (use|service)"
    r"|subscribe|sign (in|up)|log ?in|read more|share this|skip to)\b"
)
_NOTICE_WORDS = 20
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_chars long, line_is_content array<boolean>"
)


def fit_line_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 3_000,
    max_sequences: int = 4_000,
) -> LineCrf:
    """Train the line CRF on at most ``max_documents`` documents labelled in ``labels_df`` (``doc_id, quality``).

    Lines are split into sequences of ``TRAINING_SEQUENCE_LINES``, of which at most ``max_sequences`` are used.
    Lines inherit their document's label, except that notices and duplicate lines are always boilerplate, and plain
    sentences in low-quality documents stay unlabelled. Returns ``PRIOR_MODEL`` if there are no labels.
    """
    sample_df = labelled_sample(docs, labels_df, "quality", max_documents)
    sequences_col = map_texts("text", _feature_sequences, "array<array<double>>").alias(
        "sequences"
    )
    sequences_df = sample_df.select("doc_id", "label", sequences_col).select(
        "doc_id", "label", F.posexplode("sequences")
    )
    train_table = (
        sequences_df.orderBy(F.xxhash64("doc_id", "pos"), "col")
        .limit(max_sequences)
        .toArrow()
    )
    features = [
        row.values.to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
        for row in train_table["col"]
    ]
    return PRIOR_MODEL.refitted(
        features, list(map(_line_labels, features, train_table["label"].to_pylist()))
    )


def assess_quality(
    docs: DataFrame, model: LineCrf = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Compute quality metrics over the full text of each document, without a shuffle.

    Returns one row per input row, with ``doc_id`` and:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of markup symbols.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated 8-gram.
    - ``base_failed``: whether the text has under 20 words or over 30% repeated words.
    - ``kept``: whether the base rules pass and ``content_share`` is at least ``min_content_share``.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``content``: text of the content lines.

    Null text is treated as empty: all metrics are 0 and it fails the base rules. Empty input returns no rows.
    """
    metrics = map_texts(
        "text", lambda texts: _compute_text_metrics(texts, model), _METRICS_SCHEMA
    )
    metrics_df = docs.select("doc_id", "text", metrics.alias("measures")).select(
        "doc_id", "text", "measures.*"
    )
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    content_share = F.coalesce(F.try_divide("content_chars", "word_chars"), F.lit(0.0))
    content_lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda _, i: F.col("line_is_content")[i]
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        F.array_join(content_lines, "\n").alias("content"),
    )


@dataclass(frozen=True)
class _Lines:
    """Flattened lines and words for a batch of texts.

    ``owners`` maps each line to its text index, and ``homes`` maps each word to its line index.
    """

    lines: pa.Array
    owners: np.ndarray
    words: pa.DictionaryArray
    homes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        words, line_indices = split_words(lines)
        return cls(
            lines,
            as_numpy(pc.list_parent_indices(line_lists)),
            words,
            line_indices,
            np.bincount(line_indices, None, len(lines)),
        )

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a word-level metric per line, given one precomputed value for each distinct word."""
        return np.bincount(
            self.homes,
            as_numpy(vocab_values)[as_numpy(self.words.indices)],
            len(self.lines),
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix: one row per line containing a word, with columns in ``PRIOR_WEIGHTS`` order."""
        lengths = np.maximum(self.lengths, 1)

        def match_fraction(pattern: str) -> np.ndarray:
            return (
                self.total(pc.match_substring_regex(self.words.dictionary, pattern))
                / lengths
            )

        line_codes = as_numpy(self.lines.dictionary_encode().indices)
        is_repeat = np.ones(len(self.lines), bool)
        is_repeat[
            np.unique(self.owners * len(self.lines) + line_codes, return_index=True)[1]
        ] = False
        repeats_prev_word = (np.diff(as_numpy(self.words.indices)) == 0) & (
            np.diff(self.homes) == 0
        )
        columns = {
            "bias": np.ones(len(self.lines)),
            "log_length": np.log(np.minimum(lengths, 100)),
            "ends_sentence": as_numpy(
                pc.match_substring_regex(self.lines, r"""[.!?…。]["'”’)]?\s*$""")
            ),
            "is_repeat": is_repeat,
            "is_notice": as_numpy(pc.match_substring_regex(self.lines, _NOTICE_PATTERN))
            & (lengths <= _NOTICE_WORDS),
            "is_at_edge": (np.diff(self.owners, prepend=-1) != 0)
            | (np.diff(self.owners, append=-1) != 0),
            "marked_words": match_fraction(MARKUP_SYMBOL),
            "letterless_words": 1 - match_fraction(r"\pL"),
            "capitalised_words": match_fraction(r"^\p{Lu}"),
            "stuttered_words": np.bincount(
                self.homes[1:], repeats_prev_word, len(self.lines)
            )
            / lengths,
            "links": match_fraction(r"^(https?://|www\.)"),
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])[
            self.lengths > 0
        ]


def _compute_text_metrics(texts: pa.Array, model: LineCrf) -> pa.Array:
    lines = _Lines.of(texts)
    features = lines.features()
    has_words = lines.lengths > 0
    scores = np.split(
        features @ model.weights,
        np.searchsorted(lines.owners[has_words], np.arange(1, len(texts))),
    )
    is_content = np.zeros(len(has_words), bool)
    is_content[has_words] = [
        state for text_scores in scores for state in model.viterbi(text_scores.tolist())
    ]
    char_counts = lines.total(pc.utf8_length(lines.words.dictionary))
    word_text_indices = lines.owners[lines.homes]

    def sum_by_text(text_indices: np.ndarray, values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    return as_struct(
        n_words=sum_by_text(lines.owners, lines.lengths),
        word_chars=sum_by_text(lines.owners, char_counts),
        n_symbols=sum_by_text(
            lines.owners,
            lines.total(
                pc.count_substring_regex(lines.words.dictionary, MARKUP_SYMBOL)
            ),
        ),
        n_dup_lines=sum_by_text(
            lines.owners[has_words], _features_by_name(features)["is_repeat"]
        ),
        n_repeat_words=sum_by_text(
            word_text_indices, _in_repeated_window(lines.words, word_text_indices)
        ),
        content_chars=sum_by_text(lines.owners, char_counts * is_content),
        line_is_content=as_lists(is_content, sum_by_text(lines.owners, None)),
    )


def _in_repeated_window(
    words: pa.DictionaryArray, text_indices: np.ndarray
) -> np.ndarray:
    hashes, is_full_window = window_hashes(words, text_indices, REPEAT_WINDOW)
    keys = hashes + text_indices.astype(np.uint64)
    sorted_keys = np.sort(keys[is_full_window])
    repeated_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    cumulative_repeats = np.cumsum(
        is_full_window & as_numpy(pc.is_in(keys, repeated_keys))
    )
    return (
        cumulative_repeats
        > np.pad(cumulative_repeats, (REPEAT_WINDOW, 0))[: len(cumulative_repeats)]
    )


def _feature_sequences(texts: pa.Array) -> pa.Array:
    """Split each text's line features into flattened sequences of up to ``TRAINING_SEQUENCE_LINES`` lines."""
    lines = _Lines.of(texts)
    step = TRAINING_SEQUENCE_LINES
    text_features = np.split(
        lines.features(),
        np.searchsorted(lines.owners[lines.lengths > 0], np.arange(1, len(texts))),
    )
    sequences = [
        [rows[start : start + step].ravel() for start in range(0, len(rows), step)]
        for rows in text_features
    ]
    return pa.array(sequences, pa.list_(pa.list_(pa.float64())))


def _line_labels(features: np.ndarray, good_document: bool) -> np.ndarray:
    columns = _features_by_name(features)
    is_plain_sentence = (columns["ends_sentence"] > 0) & (
        columns["marked_words"] + columns["stuttered_words"] == 0
    )
    inherited_labels = (
        CONTENT
        if good_document
        else np.where(is_plain_sentence, UNLABELLED, BOILERPLATE)
    )
    return np.where(
        columns["is_repeat"] + columns["is_notice"] > 0, BOILERPLATE, inherited_labels
    )


def _features_by_name(features: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(PRIOR_WEIGHTS, features.T, strict=True))
