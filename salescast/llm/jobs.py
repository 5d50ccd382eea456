"""Jobs that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    pii,
    quality,
    sharding,
    toxicity,
    url_filter,
)
from salescast.llm.columns import in_fold
from salescast.llm.pii_candidates import HIGH_CONFIDENCE_PATTERNS, KINDS
from salescast.llm.pii_examples import generate_synthetic_examples
from salescast.llm.url_filter import ALLOW, BLOCK, SiteRule
from salescast.operators.ordering import with_row_numbers
from salescast.sources.inputs import read_input

SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.9 on word trigrams."""
    return jaccard_join.jaccard_components(
        _read_documents(spark, data_dir), ngram=3, percent=90
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each document for PII without exposing the matched text.

    Returns the high-confidence span count per kind, a SHA-256 of the list of those spans, and a list of all ``spans``.
    """
    docs = _read_documents(spark, data_dir)
    detections = pii.detect_pii(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    confident_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(confident_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind) for kind, _ in HIGH_CONFIDENCE_PATTERNS),
        F.sha2(_format_spans(confident_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, content line ratio, and keep/drop decision."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_line_model(docs, read_input(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("content")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels is ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in training sequences of 512 to 8,192 words."""
    return packing.pack_documents(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page. Pages matched by ``SITE_RULES`` provide the training labels for the rest."""
    pages = read_input(spark, data_dir, "pages")
    mined_rules = url_filter.mine_rules(url_filter.apply_site_rules(pages, SITE_RULES))
    return url_filter.classify_urls(pages, mined_rules, SITE_RULES).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized data mix, capped at three epochs per source."""
    docs = _read_documents(spark, data_dir)
    return mixing.allocate(docs, build_mix_config(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 2, folds=4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return exact_dedup.mark_duplicates(_read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by row count, co-locating identical texts.

    ``law`` is the balancing strategy. ``grown_shard`` is null because adding a shard would reassign all documents.
    """
    balance = "rows"
    assigned = sharding.assign_shards(
        _read_documents(spark, data_dir), SHARDS, balance=balance
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(balance).alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~_is_held_out()))


def build_mix_config(docs: DataFrame) -> mixing.MixConfig:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[
        ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return mixing.MixConfig(sources.select("source", weight.alias("weight")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return in_fold("doc_id", 1, folds=3)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""

    def to_sort_entry(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "label"
        )
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            label,
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sort_entry))["label"], ",")
