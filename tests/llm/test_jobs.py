"""Validate every corpus job on the shared tables against SQL, a reference implementation or held-out labels."""

import hashlib
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from salescast.llm import jobs, jobs_sql
from salescast.llm.packing import SEQUENCE_LENGTHS
from tests.llm.corpus import split_words
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_quality import METRIC_COLUMNS, figures_by_hand
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def docs(data_dir):
    return run_sql(
        "SELECT * FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id",
        data_dir,
    ).to_pandas()


@pytest.fixture
def result_of(spark, data_dir, docs):
    """Return a job runner that checks for one row per document and joins the output to the labelled documents."""

    def run_job(job) -> pd.DataFrame:
        result = job(spark, data_dir).toPandas()
        assert sorted(result.doc_id) == list(docs.doc_id)
        return docs.fillna({"text": ""}).merge(
            result, on="doc_id", suffixes=("", "_returned")
        )

    return run_job


def compute_fold_ids(df, num_folds):
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_exact_duplicate_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, data_dir), jobs_sql.DUPLICATE_GROUPS, data_dir
    )


def test_similarity_components_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.similar_documents(spark, data_dir),
        jobs_sql.SIMILARITY_COMPONENTS,
        data_dir,
    )


def test_quality_verdicts_match_reference_metrics_and_labels(result_of):
    df = result_of(jobs.quality_verdicts)
    keep_rate = df[~df.base_failed].groupby("quality").kept.mean()

    assert list(df[list(METRIC_COLUMNS)].itertuples(index=False, name=None)) == list(
        map(figures_by_hand, df.text)
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1


def test_toxicity_predictions_match_held_out_labels(result_of):
    df = result_of(jobs.toxicity_scores)
    positive_rate = df[df.held_out].groupby("toxic").predicted.mean()

    assert (
        df.held_out.equals(compute_fold_ids(df, 3) == 1)
        and df.score.between(0, 1).all()
    )
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.02


def test_language_predictions_match_held_out_labels(result_of):
    df = result_of(jobs.document_languages)
    held_out_df = df[df.held_out & df.lang.notna() & (df.text != "")]

    assert (
        df.held_out.equals(compute_fold_ids(df, 4) == 2)
        and df.score.between(0, 1).all()
    )
    assert (held_out_df.lang_pred == held_out_df.lang).mean() > 0.99


def test_source_mix_meets_weighted_targets(result_of):
    df = result_of(jobs.source_mix)
    source_stats = df.groupby("source", dropna=False).agg(
        {"target": "max", "taken": "sum", "size": ["max", "sum"]}
    )
    target, allocated, max_size, total_size = (
        source_stats[column] for column in source_stats
    )

    assert (
        list(df["size"]) == [len(split_words(text)) for text in df.text]
        and (df.taken <= 3 * df["size"]).all()
    )
    assert (
        target.sum() == pytest.approx(total_size.sum())
        and ((allocated - target).abs() <= max_size / 2).all()
    )
    target_per_weight = (target / [1 + i % 3 for i in range(len(target))])[
        target < 3 * total_size
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())


def test_shards_are_balanced_and_colocate_duplicates(result_of):
    df = result_of(jobs.document_shards)
    counts = df.shard.value_counts()

    assert sorted(counts.index) == list(range(24)) and counts.max() - counts.min() <= 1
    assert (df.groupby("text").shard.nunique() == 1).all()


def test_packed_sequences_preserve_token_counts_with_little_padding(
    spark, data_dir, docs
):
    chunks = jobs.packed_sequences(spark, data_dir).toPandas()
    sequences = chunks.groupby("sequence_id").agg({"length": "sum", "capacity": "max"})

    assert list(chunks.groupby("doc_id").length.sum()) == [
        len(split_words(text)) for text in docs.text.fillna("")
    ]
    assert (
        sequences.capacity.isin(SEQUENCE_LENGTHS).all()
        and (sequences.length <= sequences.capacity).all()
    )
    assert sequences.length.sum() > 0.99 * sequences.capacity.sum()


def test_url_verdicts_cover_all_pages_and_follow_site_rules(spark, data_dir):
    classified_df = jobs.url_verdicts(spark, data_dir).toPandas()
    site_matches_df = classified_df.dropna(subset="rule")
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.SITE_RULES}

    assert (
        sorted(classified_df.page_id)
        == run_sql("SELECT page_id FROM pages ORDER BY 1", data_dir)[0].to_pylist()
    )
    assert list(site_matches_df.verdict) == list(
        site_matches_df.rule.map(verdict_by_rule)
    )
    assert (
        set(classified_df.dropna(subset="mined_rule").verdict)
        == {"allow", "block"}
        == set(classified_df.verdict)
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, small_data_dir, monkeypatch
):
    def capture_input(stage_fn):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.toPandas().sort_values("doc_id"))
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stage_inputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, small_data_dir).toPandas()
    raw_df, non_toxic_df, exact_dedup_df, near_dedup_df, mixed_df = stage_inputs

    assert all(list(docs.columns) == list(raw_df.columns) for docs in stage_inputs)
    toxic_df = (
        jobs.toxicity_scores(spark, small_data_dir).where("predicted = 1").toPandas()
    )
    assert (
        set(raw_df.doc_id) - set(non_toxic_df.doc_id) == set(toxic_df.doc_id) != set()
    )
    assert list(exact_dedup_df.doc_id) == list(
        non_toxic_df.drop_duplicates("text", keep="last").doc_id
    )
    root_indices = [
        i
        for i, _, component, _ in brute_force_jaccard_join(exact_dedup_df.text, 5, 80)
        if i == component
    ]
    assert (
        list(near_dedup_df.doc_id)
        == list(exact_dedup_df.doc_id.iloc[root_indices])
        != list(exact_dedup_df.doc_id)
    )
    assert (
        set(mixed_df.doc_id) < set(near_dedup_df.doc_id)
        and 1 < mixed_df.doc_id.value_counts().max() <= 3
    )
    word_counts = (
        mixed_df.text.map(lambda text: len(split_words(text)))
        .groupby(mixed_df.doc_id)
        .sum()
    )
    assert dict(chunks.groupby("doc_id").length.sum()) == dict(word_counts)
