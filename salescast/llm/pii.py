"""Detect and redact PII with candidate spans and gradient-boosted trees, using only SQL expressions.

High-recall patterns generate overlapping candidate spans (``pii_candidates``). Boosted trees score each span from its
format and context, and a per-kind threshold, calibrated on held-out examples, selects the redactions. Spans that pass
strict format validation are always redacted. The fitted trees are compiled into one SQL expression, so a corpus is
processed in a single scan with no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.columns import let, null_to_empty, prefix_scan
from salescast.llm.pii_candidates import KINDS, candidate_spans, high_confidence_spans
from salescast.llm.staging import stage

_FIT_PARTITIONS = 4
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SpanModel:
    """A fitted span classifier.

    ``probability_sql`` scores a ``candidate`` from its features; ``thresholds`` maps each kind to its minimum score.
    """

    probability_sql: str
    thresholds: Mapping[str, float]


def fit_span_model(
    examples_df: DataFrame,
    num_trees: int = 20,
    max_depth: int = 6,
    false_negative_cost: float = 2.0,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Fit a span classifier on annotated examples, such as the synthetic ones.

    Each row of ``examples_df`` has a ``text`` and all its ground-truth ``spans`` (``kind, start, end``). At most
    ``max_candidates`` candidates are used. Three quarters of the texts train the trees. The rest are held out to choose
    the lowest-cost threshold per kind, where a false negative costs ``false_negative_cost`` and a false positive 1.
    Ties go to the threshold closest to 0.5. With no examples, the model adds nothing to the high-confidence spans.
    """
    candidate = F.explode(candidate_spans(null_to_empty("text"))).alias("candidate")
    is_pii = F.exists("spans", lambda span: _same_span(span, F.col("candidate")))
    exploded_df = examples_df.select(
        F.xxhash64("text").alias("lot"), "spans", candidate
    )
    labelled_df = exploded_df.select(
        "lot", "candidate", F.coalesce(is_pii, F.lit(False)).cast("int").alias("label")
    )
    candidates_df = stage(labelled_df.orderBy("lot", "candidate").limit(max_candidates))

    is_holdout = F.pmod("lot", F.lit(4)) == 0
    train_df = candidates_df.filter(~is_holdout).withColumn(
        "features", array_to_vector(F.col("candidate.features"))
    )
    if train_df.isEmpty():
        return SpanModel("0D", dict.fromkeys(KINDS, 0.5))
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=42,
    )
    probability_sql = model_to_sql(
        classifier.fit(train_df.repartition(_FIT_PARTITIONS)), "candidate.features"
    )
    return SpanModel(
        probability_sql,
        _calibrate_thresholds(
            candidates_df.filter(is_holdout), probability_sql, false_negative_cost
        ),
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect and redact PII in the full text of each document.

    Returns one row per input row: ``doc_id``, its ``spans`` in text order and the ``redacted`` text.

    Each span has ``kind, start, end`` (zero-based code point offsets, end exclusive), a ``score`` and a ``certain``
    flag. High-confidence (``certain``) spans are always kept. A selected candidate is dropped if another span contains
    it; for identical ranges, the higher score is kept. Redaction replaces each group of overlapping spans with
    ``[KIND]``. Null text is treated as empty and has no spans. Empty input returns no rows.
    """
    text = F.col("text")
    candidates_df = docs.select(
        "doc_id", null_to_empty("text").alias("text")
    ).withColumns(
        {"certain": high_confidence_spans(text), "candidates": candidate_spans(text)}
    )
    scored = F.expr(
        f"transform(candidates, candidate -> struct(candidate, {model.probability_sql} AS score))"
    )
    thresholds = F.create_map(
        *(F.lit(part) for entry in model.thresholds.items() for part in entry)
    )
    selected = F.filter(
        scored, lambda span: span["score"] >= thresholds[span["candidate"]["kind"]]
    )
    spans = F.concat(
        F.transform(
            "certain", lambda span: _with_sort_key(span, F.lit(1.0), certain=True)
        ),
        F.transform(
            selected,
            lambda span: _with_sort_key(
                span["candidate"], span["score"], certain=False
            ),
        ),
    )
    # Using a generator (explode) makes Spark evaluate the spans once, however often later columns reference them.
    detected_df = candidates_df.select(
        "doc_id",
        "text",
        F.explode(F.array(let(F.sort_array(spans), _drop_contained_spans))).alias(
            "spans"
        ),
    )
    return detected_df.select(
        "doc_id", "spans", _redact(text, F.col("spans")).alias("redacted")
    )


def model_to_sql(model: GBTClassificationModel, features_col: str) -> str:
    """Compile the model's predicted probability into a SQL expression over the array column ``features_col``."""

    def subtree_to_sql(lines: Iterator[str]) -> str:
        line = next(lines)
        if line.startswith("Predict:"):
            return f"{float(line.removeprefix('Predict:'))!r}D"
        feature_idx, threshold = _TREE_SPLIT_PATTERN.fullmatch(line).groups()
        left_sql = subtree_to_sql(lines)
        _ = next(lines)
        right_sql = subtree_to_sql(lines)
        return f"if({features_col}[{feature_idx}] <= {threshold}D, {left_sql}, {right_sql})"

    terms = (
        f"{weight!r}D * {subtree_to_sql(map(str.strip, tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    )
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def _same_span(first: Column, second: Column) -> Column:
    return (
        (first["kind"] == second["kind"])
        & (first["start"] == second["start"])
        & (first["end"] == second["end"])
    )


def _calibrate_thresholds(
    candidates_df: DataFrame, probability_sql: str, false_negative_cost: float
) -> dict[str, float]:
    score_pct = F.expr(
        f"transform(array(candidate), candidate -> floor(100 * {probability_sql}))[0]"
    ).alias("percent")
    histogram = (
        candidates_df.groupBy("candidate.kind", score_pct, "label").count().collect()
    )

    def compute_cost(target_kind: str, threshold: int) -> float:
        return sum(
            count * (false_negative_cost if label else 1.0)
            for kind, score_pct, label, count in histogram
            if kind == target_kind and (score_pct >= threshold) != bool(label)
        )

    return {
        kind: min(
            range(5, 100), key=lambda pct: (compute_cost(kind, pct), abs(pct - 50))
        )
        / 100
        for kind in KINDS
    }


def _with_sort_key(span: Column, score: Column, certain: bool) -> Column:
    """Prefix the span with a sort key that orders it after every span containing it."""
    kind, start, end = (span[name].alias(name) for name in ("kind", "start", "end"))
    rank = (F.lit(-2.0) if certain else -score).alias("rank")
    scored_span = F.struct(
        kind, start, end, score.alias("score"), F.lit(certain).alias("certain")
    )
    return F.struct(
        start, (-span["end"]).alias("shortness"), rank, scored_span.alias("span")
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_contained_spans(in_order: Column) -> Column:
    def filter_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda x, i: x["certain"] | (x["end"] > max_ends[i])
            ),
        )

    return let(in_order["span"], filter_spans)


def _redact(text: Column, spans: Column) -> Column:
    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            gap = F.array_join(
                F.slice(chars, max_ends[i] + 1, span["start"] - max_ends[i]), ""
            )
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    # A character array supports random access, whereas every substring call scans the string from the start.
    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
